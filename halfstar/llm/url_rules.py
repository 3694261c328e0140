"""Judge URLs by host and path rules with hashed lookup expressions.

Every URL expands into the expressions that a rule could name: each suffix of
its host joined with each slash-ended prefix of its path. Expressions meet
rules by a short hash prefix; full digests then confirm the match and the
longest rule decides. Host and path are worked out once per distinct pair, so
a host or URL that fills much of the table costs no more than a rare one.
Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.workspace import Workspace

PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?', '#' or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (host, path, verdict) as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default_verdict: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of those names are replaced).

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path, which must end with '/' (others raise an error). The
    longest fitting rule wins, then the one of the longer host, then 'allow'
    before 'block'. URLs without a rule, among them null ones and those
    without '://', have a null ``rule`` and ``default_verdict``. Repeated and
    null keys in ``pages`` change nothing: each row is judged by its URL.
    """
    workspace = Workspace(pages.sparkSession)
    path = F.when(F.col("path").endswith("/"), F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("a rule's path must end with '/': "), F.col("path"))))
    rules = rules.where("host is not null and path is not null").select(
        "host", path.alias("path"), "verdict").withColumns({
            "digest": _digest(F.col("host"), F.col("path")),
            "labels": F.size(F.split("host", r"\.")), "depth": F.size(F.split("path", "/")) - 1})
    deepest = rules.agg(F.max("labels"), F.max("depth")).first()
    labels, depth = (x or 0 for x in deepest)

    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    addresses = judged.select("host", "path").distinct()
    host_labels, path_parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(host_labels), F.lit(max(labels, 1)))),
                           lambda n: F.array_join(F.slice(host_labels, F.size(host_labels) - n + 1, n), "."))
    slashes = F.least(F.size(path_parts) - 1, F.lit(depth))
    prefixes = F.when(slashes > 0, F.transform(
        F.sequence(F.lit(1), slashes), lambda n: F.concat(F.array_join(F.slice(path_parts, 1, n), "/"), F.lit("/"))))
    expressions = addresses.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes")) \
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix")) \
        .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest")) \
        .withColumn("short", F.left("digest", F.lit(PREFIX_HEX_DIGITS)))
    known = rules.select(F.left("digest", F.lit(PREFIX_HEX_DIGITS)).alias("short"), F.col("digest").alias("rule_digest"),
                         F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                                  (F.col("verdict") == "allow").alias("allows"),
                                  F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    matched = expressions.join(known, "short").where("digest = rule_digest") \
        .groupBy("host", "path").agg(F.max("found").alias("found"))
    matched = workspace.save(matched.select("host", "path", "found.rule", F.col("found.verdict").alias("verdict")),
                             "matched-urls")
    return judged.drop("rule", "verdict").join(matched, ["host", "path"], "left").select(
        *[c for c in judged.columns if c.lower() not in ("rule", "verdict")], "rule",
        F.coalesce("verdict", F.lit(default_verdict)).alias("verdict"))
