"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import (
    decontamination,
    inner_products,
    language,
    line_dedup,
    near_duplicates,
    periodic_runs,
    quality,
    repeated_passages,
    toxicity,
    url_rules,
)
from halfstar.llm.packing import four_byte_ids, pack_pieces, sequence_tokens, token_pieces
from halfstar.llm.token_records import read_index, read_token_records, write_token_records
from halfstar.workspace import Workspace

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 80% alike, over links."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents", "doc_id", "text"), shingle_words=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words lie in benchmark passages, and of which items."""
    found = decontamination.find_contamination(read(spark, folder, "documents", "doc_id", "text"),
                                               read(spark, folder, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL judged by the host and path rules."""
    judged = url_rules.judge_urls(read(spark, folder, "pages", "page_id", "url"), url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many lines go as repeats, and the digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_records(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents tokenized to binary record files and read back: place, length and checksum of each."""
    records = Workspace(spark).path("token-records")
    write_token_records(read(spark, folder, "documents", "doc_id", "text"), records,
                        tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=0)
    found = read_token_records(read_index(spark, records), records)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    return pack_documents(read(spark, folder, "documents", "doc_id", "text"), tokenizers)


def pack_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents' pieces, with a checksum of their ids instead of the ids."""
    pieces = token_pieces(documents, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1, max_tokens=4096)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def training_sequences(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its token ``ids``, the ``pieces`` in it and their ``doc_ids``.

    Pieces are placed by their lengths alone; their ids are written once and
    join the places afterwards. On the way they take two bytes each, which hold
    every id of this vocabulary.
    """
    pieces = token_pieces(documents, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1, max_tokens=4096, id_bytes=2)
    pieces = Workspace(documents.sparkSession).save(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces")
    places = pack_pieces(pieces.select("piece_id", "length")).select("piece_id", "sequence_id", "offset")
    return four_byte_ids(sequence_tokens(pieces.join(places, "piece_id"))).withColumn("doc_ids", F.transform("pieces", lambda p: p["doc_id"]))


def score_toxicity(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` scored by a classifier chain trained on the folder's labelled documents."""
    sample = toxicity.training_sample(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "labels", "doc_id", "toxic"))
    return toxicity.predict_toxicity(documents, toxicity.fit_chain(*sample))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability of each toxicity category and the verdict."""
    return score_toxicity(spark, read(spark, folder, "documents", "doc_id", "text"), folder).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the posterior of the quality heuristics and the learned quality."""
    return quality.score_quality(read(spark, folder, "documents", "doc_id", "text")).drop("text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a third of the documents are held out from training."""
    documents = read(spark, folder, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language.fit_language_model(documents.where(~F.col("held_out")))
    return language.predict_language(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = read(spark, folder, "embeddings", "vec_id", "embedding")
    return inner_products.largest_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def periodic_run_summary(documents: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the longest of them, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_periodic_runs(documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words lie in passages of 50 words that an earlier document holds, and the digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
