"""The current-ratings stream against a brute-force fold of a small feed.

The feed is made up for the test: re-ratings, a withdrawal, a redelivered
copy, and an older event that arrives after the withdrawal and must lose to
it. Each file is one micro-batch and every batch is compacted, so the result
is read from snapshots and the batches after them.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.streaming import feed

T0 = dt.datetime(2009, 1, 1, tzinfo=dt.timezone.utc)
STAMP = pa.timestamp("us", tz="UTC")
FEED_SCHEMA = pa.schema([("event_id", pa.int64()), ("user_id", pa.int64()), ("movie_id", pa.int64()),
                         ("rating", pa.float64()), ("rated_at", STAMP), ("received_at", STAMP)])


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# (event_id, user_id, movie_id, rating, rated_at, received_at), one list per landed file.
FILES = [
    [(1, 10, 100, 4.0, at(0), at(1)), (2, 10, 101, 3.0, at(2), at(3)), (3, 11, 100, 5.0, at(4), at(5))],
    [(4, 10, 100, 2.5, at(10), at(11)), (4, 10, 100, 2.5, at(10), at(11)), (5, 11, 100, None, at(12), at(13))],
    [(6, 11, 100, 1.0, at(6), at(20)), (7, 12, 102, 0.5, at(21), at(22))],
    [(8, 10, 101, 3.5, at(30), at(31)), (9, 12, 102, None, at(32), at(33)), (10, 12, 102, 4.5, at(34), at(35))],
]


def brute_force(files):
    latest = {}
    for rows in files:
        for event_id, user, movie, rating, rated_at, _received in rows:
            key = (rated_at, event_id)
            if (user, movie) not in latest or key > latest[(user, movie)][0]:
                latest[(user, movie)] = (key, rating)
    return sorted((u, m, r, k[1]) for (u, m), (k, r) in latest.items() if r is not None)


def laid_out(files):
    """The feed's folder, and a target beside it."""
    root = tempfile.mkdtemp(prefix="halfstar-feed-")
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    for i, rows in enumerate(files):
        path = os.path.join(feed_dir, f"events-{i}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(FEED_SCHEMA.names, r)) for r in rows], FEED_SCHEMA), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return feed_dir, feed.StreamTarget(os.path.join(root, "out"), os.path.join(root, "ckpt"))


def test_current_ratings_with_snapshots(spark):
    feed_dir, target = laid_out(FILES)
    got = feed.current_ratings(spark, feed_dir, target, max_files_per_trigger=1, compact_every=1)
    rows = sorted((r["user_id"], r["movie_id"], r["rating"], r["event_id"]) for r in got.collect())
    assert rows == brute_force(FILES)
    assert os.path.isdir(os.path.join(target.output, "snapshots"))


def test_hourly_counts_lose_only_late_events(spark):
    """Every event at most two hours behind the newest one counts once; later ones may be dropped, none is invented."""
    rng = random.Random(12)
    events, received = [], 0
    for i in range(400):
        received += rng.randint(0, 20)
        late = rng.choice([0, 0, 3, 30, 100, 119, 121, 400])
        events.append((i, i % 7, i % 5, 3.0, at(received - late), at(received)))
    files = [events[n:n + 60] + events[n:n + 5] for n in range(0, len(events), 60)]
    surely, at_most, newest = Counter(), Counter(), None
    for event in events:
        newest = max(newest or event[4], event[4])
        hour = event[4].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        at_most[hour] += 1
        surely[hour] += event[4] >= newest - dt.timedelta(hours=2)
    rows = feed.hourly_counts(spark, *laid_out(files), 1).collect()
    counted = {r["window_start"].replace(tzinfo=None): r["n_events"] for r in rows}
    assert len(counted) == len(rows)
    assert {hour for hour, n in surely.items() if n} <= set(counted)
    assert all(surely[hour] <= n <= at_most[hour] for hour, n in counted.items())
