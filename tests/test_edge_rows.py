"""Hand-written rows where a rule is easily broken: line ends, over-long numbers, damaged bytes, late files."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.operators.histograms import ten_bin_histogram
from halfstar.operators.least_squares import fit_least_squares
from halfstar.operators.profile import column_summary
from halfstar.plans import chart_jobs
from halfstar.streaming import drops, feed
from halfstar.workspace import Workspace
from test_streaming import FEED_SCHEMA, FILES, at


def test_mean_of_whole_numbers_is_a_full_double(spark):
    row = column_summary(spark.createDataFrame([(1,), (2,), (2,)], "id long")).first()
    assert row["mean"] == 5 / 3


def test_effects_equal_but_for_rounding_fall_in_one_bin(spark):
    rows = ten_bin_histogram(spark.createDataFrame([(1.0,), (1.0000000000000002,)], "x double"), "x").collect()
    assert [(r["bin"], r["n"]) for r in rows] == [(0, 2)]


def test_unfinished_fit_is_an_error(spark):
    train = spark.createDataFrame([(u, m, float((u * 7 + m * 3) % 5)) for u in range(12) for m in range(9) if (u + m) % 4],
                                  "user_id long, movie_id long, rating double")
    with pytest.raises(RuntimeError, match="not converged"):
        fit_least_squares(train, 2.0, Workspace(spark).save, max_iterations=1)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_popularity_trend_stays_within_the_means(spark, request, which):
    folder = request.getfixturevalue(which)
    fits = [r["fit"] for r in chart_jobs.popularity_smooth_job(spark, folder).collect()]
    assert 2 < min(fits) and max(fits) < 5


def test_damaged_line_is_quarantined_alone(spark):
    """A made-up file with one byte that is not UTF-8."""
    root = tempfile.mkdtemp(prefix="halfstar-drops-")
    os.makedirs(f"{root}/in")
    with open(f"{root}/in/ratings-1.dat", "wb") as f:
        f.write(b"# head\n1::2::4::100\n1::\xff3::4::100\n1::4::4::100\n")
    good, bad = drops.ingest_drop_folder(spark, f"{root}/in", feed.StreamTarget(f"{root}/good", f"{root}/c1"),
                                         feed.StreamTarget(f"{root}/bad", f"{root}/c2"))
    assert sorted(r["movie_id"] for r in good.collect()) == [2, 4]
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(3, "number")]


def test_file_delivered_late_lands_in_full(spark):
    """Files of a made-up feed arrive out of turn by more than two hours, one with a redelivered event."""
    root = tempfile.mkdtemp(prefix="halfstar-late-")
    os.makedirs(f"{root}/in")
    late = [(20, 1, 1, 4.0, at(1), at(2)), (21, 1, 2, None, at(1), at(2)), FILES[0][0]]
    for i, rows in enumerate([FILES[0], [(30, 2, 1, 3.0, at(300), at(301))], late]):
        path = f"{root}/in/events-{i}.parquet"
        pq.write_table(pa.Table.from_pylist([dict(zip(FEED_SCHEMA.names, r)) for r in rows], FEED_SCHEMA), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    landed = feed.land_events(spark, f"{root}/in", feed.StreamTarget(f"{root}/out", f"{root}/c"), max_files_per_trigger=1)
    assert sorted(r["event_id"] for r in landed.collect()) == [1, 2, 3, 20, 21, 30]
    stats = feed.movie_stats(spark, f"{root}/in", feed.StreamTarget(f"{root}/out2", f"{root}/c2"), max_files_per_trigger=1)
    assert {r["movie_id"]: tuple(r)[1:] for r in stats.collect()} == {
        100: (2, 4.5, 0), 101: (1, 3.0, 0), 1: (2, 3.5, 0), 2: (0, None, 1)}
