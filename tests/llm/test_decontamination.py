"""Benchmark passages against a plain word-by-word search."""

import pickle
import re

import pytest

from halfstar.llm.decontamination import BLOCK_WINDOWS, find_contamination, remove_contamination, window_blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(rows, items, size=13):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1)) if words else ():
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in rows:
        words, hit, ids = words_of(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    ids |= found
        out[doc] = (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))
    return out


def found(documents, benchmark, **options):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["hit_items"], r["contaminated"])
            for r in find_contamination(documents, benchmark, **options).collect()}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("block", [200_000, 700])
def test_matches_brute_force_on_tables(spark, request, which, block):
    folder = request.getfixturevalue(which)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    expected = brute_force([tuple(r) for r in documents.collect()],
                           [tuple(r) for r in benchmark.select("item_id", "text").collect()])
    assert any(x[3] for x in expected.values())
    assert found(documents, benchmark, block_windows=block) == expected


def test_short_items_nulls_and_overlaps(spark, documents):
    items = [(1, "alpha beta"), (2, "beta gamma delta"), (3, None), (4, " - "), (None, "zeta"), (5, "ALPHA, beta!"),
             (6, "é ünder 9"), (7, " ".join(f"k{i}" for i in range(20)))]
    texts = ["Alpha-Beta gamma_delta zeta", "", None, "alphabeta", "beta alpha", "É ünder 9 é ÜNDER 9 é ünder 9",
             "x " * 70_000 + " ".join(f"K{i}" for i in range(2, 17)) + " end", "alpha beta"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = list(enumerate(texts))
    assert found(documents(rows), benchmark) == brute_force(rows, [x for x in items if x[0] is not None])
    assert found(documents(rows), benchmark.limit(0))[0] == (5, 0, [], False)
    assert find_contamination(documents([]), benchmark).count() == 0


def test_removal_of_documents_and_spans(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    df = documents(["Keep this. One, two three! And this.", "nothing here", None]).selectExpr("*", "'x' as N_HIT", "1 as other")
    assert [r["doc_id"] for r in remove_contamination(df, benchmark).collect()] == [1, 2]
    cut = remove_contamination(df, benchmark, spans_only=True)
    assert cut.columns == df.columns
    assert [r["text"] for r in cut.orderBy("doc_id").collect()] == ["Keep this. ! And this.", "nothing here", None]


def test_a_block_of_windows_stays_small(spark):
    # Items of every length from 1 to 13 words and long ones, 200,000 windows in all.
    short = spark.range(65_000).selectExpr("id", "1 + id % 13 as n")
    long = spark.range(135).selectExpr("100000 + id as id", "1012 as n")
    benchmark = short.union(long).selectExpr(
        "id as item_id", "concat_ws(' ', transform(sequence(1, n), i -> hex(hash(id, i)))) as text")
    block, = window_blocks(benchmark, 13, BLOCK_WINDOWS)
    assert len(block.hashes) == 200_000
    table = len(block.likely)
    assert len(pickle.dumps(block)) - table < 200_000 * 80
    assert len(list(window_blocks(benchmark, 13, 50_000))) > 3
