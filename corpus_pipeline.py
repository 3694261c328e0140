"""From crawled documents to packed training sequences, in stages.

Each stage is a function of (spark, docs, folder of tables) that works on all
documents the stage before kept and returns the ones it keeps, with the
columns of ``documents``; the last returns the packed training sequences.
Further columns of ``documents`` pass through unchanged, whatever their names. ``run`` writes every stage's result as Parquet
and reads it again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.decontamination import remove_contamination
from halfstar.llm.line_dedup import drop_repeated_lines
from halfstar.llm.near_duplicates import near_duplicates
from halfstar.workspace import Workspace


def on_texts(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ids and texts, with all other columns set aside so that none of its own replaces them."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("set_aside")
    done = step(docs.select("doc_id", "text", others))
    return done.select(*(F.col("text") if c == "text" else F.col("set_aside").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    return on_texts(docs, lambda texts: queries.score_toxicity(spark, texts, sf_dir).where("not toxic"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    return on_texts(docs, drop_repeated_lines)


def _first_of_each_group(docs: DataFrame) -> DataFrame:
    workspace = Workspace(docs.sparkSession)
    rows = workspace.save(docs.withColumn("row_id", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_id")
    members = workspace.save(rows.select("row_id", "doc_id").join(groups, "row_id"), "members")
    has_words = F.col("n_shingles") > 0
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_id"))
    kept = members.groupBy(F.when(has_words, F.col("component_id")).alias("group"), F.when(~has_words, F.col("doc_id")).alias("wordless")) \
        .agg(first.alias("first")).select("first.row_id")
    dropped = workspace.save(members.join(kept, "row_id", "left_anti").select("row_id"), "duplicates")
    return rows.join(dropped, "row_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``.

    Each row is compared as a document of its own, so of rows that repeat a
    ``doc_id`` or have none, copies go too. Rows without words are copies if
    they share their ``doc_id``.
    """
    return on_texts(docs, _first_of_each_group)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not hold passages of the benchmark."""
    return on_texts(docs, lambda texts: remove_contamination(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, holding all documents."""
    return queries.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    workspace = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name)
    return docs
