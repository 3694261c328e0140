"""The whole pipeline over tables with nulls, repeated rows, clashing columns and no rows."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm import queries


def test_pipeline_on_odd_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd)
    kept = packed.selectExpr("explode(doc_ids) as doc_id").distinct().count()
    assert 0.6 * documents.count() < kept < documents.count()
    assert packed.where("length(ids) > 4 * 4096").isEmpty()
    assert packed.select("sequence_id").distinct().count() == packed.count()


def test_sequences_hold_every_token_once(documents):
    texts = ["one two three", None, "four " * 9000, "", "five", "five"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    found = {i: {} for i in want}
    for row in queries.training_sequences(documents(texts)).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        ends = [p["offset"] for p in row["pieces"][1:]] + [len(ids)]
        for piece, end in zip(row["pieces"], ends):
            found[piece["doc_id"]][piece["piece"]] = ids[piece["offset"]:end]
    assert {i: [x for _, piece in sorted(pieces.items()) for x in piece] for i, pieces in found.items()} == want


def test_stages_keep_the_callers_columns(spark, documents, sf001):
    """Columns named like those that the operators add come out as they went in; so does a table without rows."""
    clashing = {"n_words": 777, "n_lines": 778, "n_removed": 779, "toxic": 5, "p_toxic": 6, "row_id": 7, "component_id": 8, "kept": 9, "set_aside": 10}
    df = documents([f"some words of text {i} " * 9 for i in range(5)]).selectExpr("*", *(f"{v} as {c}" for c, v in clashing.items()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, df, sf001)
        assert rows.columns == df.columns, name
        found = [r.asDict() for r in rows.collect()]
        assert found and all(r[c] == v for r in found for c, v in clashing.items()), name
        assert stage(spark, df.limit(0), sf001).count() == 0
    assert corpus_pipeline.pack(spark, df.limit(0), sf001).count() == 0


def test_near_dedup_of_repeated_rows_and_rows_without_id(spark, documents):
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    df = documents([(2, first), (2, first), (1, first), (None, first), (3, second), (3, second), (3, third), (None, "no id"),
                    (None, "no id"), (None, "other"), (4, None), (4, None), (5, None)]).coalesce(1)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert kept.columns == df.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (1, first), (3, second), (3, third), (None, "no id"), (None, "other"), (4, None), (5, None)]))
