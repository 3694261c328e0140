"""Repeatable, exact stratified splits and the cold-row rules around them.

The target is cut into at most four strata at its distinct quartile breaks.
In each stratum exactly ceil(p * size) rows are held out: those with the
smallest split hash, a seeded MD5 of the row. Finding the boundary never
ranks all rows: rows are counted per stratum and hash prefix (a small
map-side combined aggregate), running totals over that small table locate
the prefix holding the boundary, and only that prefix's distinct hashes are
counted to find the boundary hash. Hashes are spread evenly, so the prefixes
around the held-out share, where the boundary nearly always lies, are counted
by whole hash at once and the rows are hashed a single time. Rows with a hash equal to the boundary are
identical copies; if only some of them are held out, they are numbered per
input partition, so even a group of copies holding a third of the data is
spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.functions.hashing import half_stars, hash_text
from halfstar.operators.joins import flag_membership, lookup
from halfstar.operators.quantiles import counted_quantiles, repeated_value_quantiles, value_counts

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
NULL_STRATUM = -1


def prefix_chars(rows: int) -> int:
    """Hex prefix length giving about sqrt(rows) buckets, so both the bucket
    table and one bucket's rows stay near sqrt(rows)."""
    chars = 1
    while 16 ** chars < rows ** 0.5 and chars < 8:
        chars += 1
    return chars


def expected_prefixes(fraction: float, rows: int, chars: int) -> tuple[str, str]:
    """First and last hash prefix within eight standard deviations of the held-out share of ``rows`` evenly spread hashes."""
    reach = 8 * (fraction * (1 - fraction) / max(rows / 8, 1)) ** 0.5
    low, high = (min(max(int((fraction + side * reach) * 16 ** chars), 0), 16 ** chars - 1) for side in (-1, 1))
    return f"{low:0{chars}x}", f"{high:0{chars}x}"


def quantile_breaks(df: DataFrame, column: str = "rating", counts: dict[str, int] | None = None) -> list[float]:
    """Distinct values among the 0, 25, 50, 75 and 100% quantiles, ascending."""
    q, n = repeated_value_quantiles(df, column, QUARTILES)
    if counts is not None:
        counts[column] = n
    return sorted({v for v in q.values() if v is not None})


def stratified_split(df: DataFrame, fraction: float = 0.1, tag: str = "holdout", seed: int = 1,
                     extra_hash_columns: list[str] | None = None,
                     breaks: list[float] | None = None) -> DataFrame:
    """Mark ``held_out`` rows: exactly ceil(fraction * size) per rating stratum."""
    counts: dict[str, int] = {}
    cuts = quantile_breaks(df, "rating", counts) if breaks is None else breaks
    return exact_holdout(df, stratum_of(F.col("rating"), cuts),
                         holdout_hash(tag, seed, extra_hash_columns), fraction, counts.get("rating"))


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """Number of interior breaks strictly below the value; null stays null."""
    count = F.lit(0)
    for b in breaks[1:-1]:
        count = count + F.when(value > F.lit(b), 1).otherwise(0)
    return F.when(value.isNotNull(), count).cast("int")


def quantile_strata(df: DataFrame, breaks: list[float], column: str = "rating") -> DataFrame:
    """One row per occupied stratum: ``stratum, lower, upper, n``."""
    spark = df.sparkSession
    bounds = [(k, breaks[k], breaks[k + 1]) for k in range(len(breaks) - 1)]
    if len(breaks) == 1:
        bounds = [(0, breaks[0], breaks[0])]
    edges = spark.createDataFrame(bounds, "stratum int, lower double, upper double")
    counts = df.groupBy(stratum_of(F.col(column), breaks).alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(edges), "stratum", "left").select("stratum", "lower", "upper", "n")


def exact_holdout(df: DataFrame, stratum: Column, key: Column, fraction: float,
                  rows: int | None = None) -> DataFrame:
    """``df`` plus ``held_out``: per stratum, the ceil(fraction * size) rows with smallest ``key``.

    ``key`` is a lowercase hex hash; rows with equal keys must be identical.
    ``rows``, the row count if known, sizes the hash prefix buckets.
    """
    n = rows if rows is not None else df.count()
    keyed = df.withColumns({
        "_stratum": F.coalesce(stratum, F.lit(NULL_STRATUM)),
        "_key": key,
    }).withColumn("_prefix", F.substring("_key", 1, prefix_chars(n)))

    # Rows per stratum and hash prefix, near the expected boundary per whole hash; locate the prefix holding the boundary.
    low, high = expected_prefixes(fraction, n, prefix_chars(n))
    near = F.when(F.col("_prefix").between(low, high), F.col("_key"))
    cells = keyed.groupBy("_stratum", "_prefix", near.alias("_key")).agg(F.count(F.lit(1)).alias("cnt")).persist()
    prefixes = cells.groupBy("_stratum", "_prefix").agg(F.sum("cnt").alias("cnt"))
    running = Window.partitionBy("_stratum").orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = prefixes.withColumns({"cum": F.sum("cnt").over(running),
                                     "size": F.sum("cnt").over(Window.partitionBy("_stratum"))})
    f = Fraction(fraction).limit_denominator(1_000_000)
    quota_col = F.expr(f"(size * {f.numerator} + {f.denominator - 1}) div {f.denominator}")
    boundary = (prefixes.withColumn("quota", quota_col)
                .where((F.col("cum") - F.col("cnt") < F.col("quota")) & (F.col("quota") <= F.col("cum")))
                .select("_stratum", "_prefix", (F.col("quota") - (F.col("cum") - F.col("cnt"))).alias("need"))
                .collect())
    if not boundary:
        cells.unpersist()
        return keyed.withColumn("held_out", F.lit(False)).drop("_stratum", "_key", "_prefix")

    # Distinct hashes inside each boundary prefix; locate the boundary hash.
    def inside(rows: list) -> Column:
        found = F.lit(False)
        for r in rows:
            found = found | ((F.col("_stratum") == r["_stratum"]) & (F.col("_prefix") == r["_prefix"]))
        return found

    need_of = {r["_stratum"]: r["need"] for r in boundary}
    need_col = F.lit(None).cast("long")
    for s, need in need_of.items():
        need_col = F.when(F.col("_stratum") == s, F.lit(need)).otherwise(need_col)
    counted = [r for r in boundary if low <= r["_prefix"] <= high]
    hashes = cells.where(inside(counted)).select("_stratum", "_key", "cnt")
    others = [r for r in boundary if r not in counted]
    if others:  # in small strata, or where copies of a row abound, the boundary can lie elsewhere
        hashes = hashes.unionByName(keyed.where(inside(others)).groupBy("_stratum", "_key").agg(F.count(F.lit(1)).alias("cnt")))
    edge = boundary_hashes(hashes, need_col)
    cells.unpersist()
    return hold_up_to(keyed, edge).drop("_stratum", "_key", "_prefix")


def boundary_hashes(hashes: DataFrame, need: Column) -> list[Row]:
    """Per stratum the hash at which ``need`` rows are reached, the rows that have it (``cnt``) and how many of them to ``take``."""
    running = Window.partitionBy("_stratum").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    return (hashes.withColumns({"cum": F.sum("cnt").over(running), "need": need})
            .where((F.col("cum") - F.col("cnt") < F.col("need")) & (F.col("need") <= F.col("cum")))
            .select("_stratum", "_key", "cnt", (F.col("need") - (F.col("cum") - F.col("cnt"))).alias("take"))
            .collect())


def hold_up_to(keyed: DataFrame, edge: list[Row]) -> DataFrame:
    """``keyed`` plus ``held_out``: the rows of each stratum up to its boundary hash."""
    held = F.lit(False)
    partial = []
    for r in edge:
        in_s = F.col("_stratum") == r["_stratum"]
        if r["take"] == r["cnt"]:
            held = held | (in_s & (F.col("_key") <= F.lit(r["_key"])))
        else:
            held = held | (in_s & (F.col("_key") < F.lit(r["_key"])))
            partial.append(r)
    if not partial:
        return keyed.withColumn("held_out", held)

    # Copies at a partly taken boundary hash: number them per input partition.
    is_tie = F.lit(False)
    take_col = F.lit(None).cast("long")
    for r in partial:
        cond = (F.col("_stratum") == r["_stratum"]) & (F.col("_key") == F.lit(r["_key"]))
        is_tie = is_tie | cond
        take_col = F.when(cond, F.lit(r["take"])).otherwise(take_col)
    rest = keyed.where(~is_tie).withColumn("held_out", held)
    ties = keyed.where(is_tie).withColumn("_part", F.spark_partition_id())
    per_part = ties.groupBy("_stratum", "_part").agg(F.count(F.lit(1)).alias("_in_part"))
    before = Window.partitionBy("_stratum").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_in_part").over(before), F.lit(0))) \
                      .drop("_in_part")
    numbered = (lookup(ties, offsets, ["_stratum", "_part"], "inner")
                .withColumn("_n", F.row_number().over(Window.partitionBy("_stratum", "_part").orderBy("_key"))))
    marked = numbered.withColumn("held_out", F.col("_offset") + F.col("_n") <= take_col) \
                     .drop("_part", "_offset", "_n")
    return rest.unionByName(marked)


def surely_placed(fraction: float, rows: int) -> tuple[str, str]:
    """Hashes below the first are held out and from the second on kept, if ``rows`` hashes are spread evenly.

    The boundary lies between them, within eight standard deviations of its expected place.
    """
    reach = 8 * (fraction * (1 - fraction) / rows) ** 0.5
    low, high = fraction - reach, fraction + reach
    return f"{int(low * 16 ** 8):08x}" if low > 0 else "", f"{int(high * 16 ** 8) + 1:08x}" if high < 1 else "g"


def write_holdout(df: DataFrame, fraction: float, name: str, save, values: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The kept and the held-out rows of ``exact_holdout`` per rating stratum, written while each row is hashed only once.

    ``df`` has its hash as ``_key``, which is not among the columns returned.
    Rows go to one of three parts of table ``name``: surely held out, surely
    kept, or so near the boundary that it has to be found first. The last are
    few. ``values`` are the ``value_counts`` of the ratings, if they can be had
    without reading ``df``.
    """
    columns = [c for c in df.columns if c != "_key"]
    values = (value_counts(df, "rating") if values is None else values).persist()
    cuts = sorted({v for v in counted_quantiles(values, QUARTILES)[0].values() if v is not None})
    stratum = F.coalesce(stratum_of(F.col("rating"), cuts), F.lit(NULL_STRATUM))
    sizes = dict(values.withColumnRenamed("value", "rating").groupBy(stratum.alias("stratum")).agg(F.sum("copies")).collect())
    values.unpersist()

    low = high = F.lit(None).cast("string")
    for s, size in sizes.items():
        first, last = surely_placed(fraction, size)
        low, high = F.when(F.col("_stratum") == s, first).otherwise(low), F.when(F.col("_stratum") == s, last).otherwise(high)
    part = F.when(F.col("_key") < low, "held_out").when(F.col("_key") >= high, "kept").otherwise("near")
    placed = df.withColumn("_stratum", stratum).withColumn("part", part)
    table = save(placed.select(*columns, F.when(F.col("part") == "near", F.col("_key")).alias("_key"), "part"), name, ["part"])
    held, kept, near = (table.where(F.col("part") == p).drop("part") for p in ("held_out", "kept", "near"))

    f = Fraction(fraction).limit_denominator(1_000_000)
    sure = dict(held.groupBy(stratum.alias("stratum")).agg(F.count(F.lit(1))).collect())
    need = {s: -(-size * f.numerator // f.denominator) - sure.get(s, 0) for s, size in sizes.items()}
    need_col = F.lit(None).cast("long")
    for s, rows in need.items():
        need_col = F.when(F.col("_stratum") == s, F.lit(rows)).otherwise(need_col)
    near = near.withColumn("_stratum", stratum)
    edge = boundary_hashes(near.groupBy("_stratum", "_key").agg(F.count(F.lit(1)).alias("cnt")), need_col)
    if {r["_stratum"] for r in edge} == {s for s, rows in need.items() if rows}:
        near = save(hold_up_to(near, edge).select(*columns, "held_out"), f"{name}_near")
        return tuple(sure_rows.select(*columns).unionByName(near.where(F.col("held_out") == side).drop("held_out"))
                     for sure_rows, side in ((kept, False), (held, True)))
    # Where copies of a row abound, hashes are not spread evenly and the boundary can lie anywhere.
    exact = exact_holdout(df.withColumnRenamed("_key", "_hash"), stratum, F.col("_hash"), fraction, sum(sizes.values()))
    exact = save(exact.select(*columns, "held_out"), f"{name}_exact")
    return exact.where(~F.col("held_out")).drop("held_out"), exact.where("held_out").drop("held_out")


def holdout_text(tag: str = "holdout", seed: int = 1) -> Column:
    """The text of a rating that the split hashes."""
    return hash_text(tag, seed, F.col("user_id"), F.col("movie_id"), half_stars(F.col("rating")), F.col("ts"))


def holdout_hash(tag: str = "holdout", seed: int = 1, extra: list[str] | None = None) -> Column:
    return F.md5(F.concat_ws(":", holdout_text(tag, seed), *[F.col(c).cast("string") for c in (extra or [])]))


@dataclass
class SplitResult:
    """A split table with ``held_out`` and ``split`` columns, and its key sets."""
    table: DataFrame
    movies_kept: DataFrame
    users_kept: DataFrame


def mark_warm(marked: DataFrame, movies_kept: DataFrame, users_kept: DataFrame) -> DataFrame:
    """Add ``warm``: the row's movie and its user each occur among the kept rows."""
    flagged = flag_membership(marked, movies_kept, "movie_id", "_movie_seen")
    flagged = flag_membership(flagged, users_kept, "user_id", "_user_seen")
    return flagged.withColumn("warm", F.col("_movie_seen") & F.col("_user_seen")) \
                  .drop("_movie_seen", "_user_seen")


def split_with_cold_rule(df: DataFrame, fraction: float, tag: str, kept_name: str, held_name: str, cold_name: str, save,
                         name: str, values: DataFrame | None = None) -> SplitResult:
    """Stratified split by the hash column ``_key``; warm held rows become ``held_name``, cold ones ``cold_name``.

    ``save(df, name, partition_by)`` writes a table and returns it read back.
    All rows are written once, as table ``name``; only the held-out ones are read again to be placed.
    """
    kept, held = write_holdout(df, fraction, name, save, values)
    movies_kept, users_kept = (save(kept.select(key).distinct(), f"{tag}_{key}s_kept") for key in ("movie_id", "user_id"))
    placed = mark_warm(held, movies_kept, users_kept)
    placed = save(placed.withColumn("split", F.when(F.col("warm"), F.lit(held_name)).otherwise(F.lit(cold_name))).drop("warm"), f"{tag}_placed", ["split"])
    table = kept.withColumns({"held_out": F.lit(False), "split": F.lit(kept_name)}).unionByName(placed.withColumn("held_out", F.lit(True)))
    return SplitResult(table, movies_kept, users_kept)
