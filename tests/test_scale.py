"""Work per task and passes over the rows stay bounded as tables grow."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.operators import factors, history, quantiles, splits, tuning
from halfstar.workspace import Workspace

RATING = "user_id long, movie_id long, rating double, ts long"


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture
def ratings(spark):
    return spark.range(20_000).selectExpr("id % 700 as user_id", "id % 90 as movie_id", "id % 10 / 2D + 0.5D as rating", "1000000000 + id as ts")


def test_tuning_looks_up_narrow_tables_only(spark, ratings, monkeypatch):
    """A value per fold and penalty for each user or movie would not fit into a broadcast."""
    tables = []
    lookup = tuning.lookup
    monkeypatch.setattr(tuning, "lookup", lambda rows, table, *more: tables.append(table) or lookup(rows, table, *more))
    tuning.cross_validate(ratings, list(range(11)), Workspace(spark).save)
    assert tables and all(len(t.columns) <= 11 and not any(isinstance(f.dataType, T.ArrayType) for f in t.schema) for t in tables)


def test_holdout_boundary_is_found_in_one_pass(spark, ratings):
    hashed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        hashed.add(1)
        return key

    rows = ratings.withColumn("key", F.md5(F.col("ts").cast("string")))
    marked = splits.exact_holdout(rows, F.lit(0), counted("key"), 0.1, 20_000)
    assert hashed.value == 20_000
    last = rows.orderBy("key").limit(2000).agg(F.max("key")).first()[0]
    assert marked.where("held_out").count() == 2000 and marked.where(F.col("held_out") != (F.col("key") <= last)).isEmpty()


def test_split_tables_are_written_while_each_row_is_hashed_once(spark, ratings):
    hashed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        hashed.add(1)
        return key

    keyed = ratings.withColumn("_key", counted(F.md5(F.col("ts").cast("string"))))
    kept, held = splits.write_holdout(keyed, 0.1, "rows", Workspace(spark).save, quantiles.value_counts(ratings, "rating"))
    assert hashed.value == 20_000
    want = splits.exact_holdout(ratings, splits.stratum_of(F.col("rating"), splits.quantile_breaks(ratings)),
                                F.md5(F.col("ts").cast("string")), 0.1)
    for part, side in ((kept, False), (held, True)):
        assert sorted(part.collect()) == sorted(want.where(F.col("held_out") == side).drop("held_out").collect())


@pytest.mark.parametrize("copied", [0, 1, 2, 3, 4, 5])
def test_split_tables_are_exact_where_most_rows_are_copies(spark, copied):
    """One row makes nine tenths of a stratum, so the boundary is not where evenly spread hashes have it."""
    copies = spark.range(9000).selectExpr(f"{copied}L as user_id", "1L as movie_id", "3D as rating", "5L as ts")
    rows = copies.unionByName(spark.range(1000).selectExpr("id + 10 as user_id", "2L as movie_id", "3D as rating", "id as ts"))
    kept, held = splits.write_holdout(rows.withColumn("_key", splits.holdout_hash()), 0.1, "rows", Workspace(spark).save)
    assert (kept.count(), held.count()) == (9000, 1000)
    last, first = (t.agg(f(splits.holdout_hash())).first()[0] for t, f in ((held, F.max), (kept, F.min)))
    assert last <= first


def test_partitioned_tables_are_written_without_a_sort(spark, ratings):
    seen = []

    class Recorded(Workspace):
        def path(self, name):
            seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            return super().path(name)

    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    saved = Recorded(spark).save(ratings.withColumn("part", F.col("ts") % 3), "parts", ["part"])
    assert int(seen[0]) >= 3 and saved.count() == 20_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_seen_movies_are_dealt_by_user_before_they_are_gathered(spark, ratings):
    users = spark.createDataFrame([(1, 0.0, [0.5])], "user_id long, b_user double, user_factors array<float>")
    movies = spark.createDataFrame([(m, 0.0, [0.1 * m]) for m in range(90)], "movie_id long, b_item double, movie_factors array<float>")
    found = factors.recommend(factors.FactorModel(3.0, users, movies), ratings)
    assert "REPARTITION_BY_COL" in plan(found)


def test_factor_blocks_grow_with_the_ratings():
    assert factors.als_blocks(1000) == 10
    assert all(rows / factors.als_blocks(rows) <= factors.BLOCK_ROWS for rows in (10**8, 10**9))


def test_history_before_the_feed_is_not_put_in_order(spark):
    events = spark.sql("select 1L as event_id, 1L as user_id, 1L as movie_id, 4D as rating, timestamp'2009-01-02 10:00:00' as rated_at, "
                       "timestamp'2009-01-02 10:00:05' as received_at")
    old = spark.createDataFrame([(1, 1, 3.0, 946_684_800), (1, 2, 5.0, 946_784_800), (2, 1, 1.0, 1_230_854_400), (1, 1, 2.0, 1_300_000_000)], RATING)
    found = history.history_features(events, old)
    assert "14246" in plan(found)  # the first day with a question, 2009-01-02
    assert found.select("user_n", "user_mean", "movie_n", "movie_mean").collect() == [(2, 4.0, 2, 2.0)]
    assert history.history_features(events.limit(0), old).count() == 0
