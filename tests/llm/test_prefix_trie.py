"""The trie of conversation beginnings against one built in Python. All turns are made up for the tests."""

import hashlib
import random

from halfstar.llm.hot_keys import join_counted
from halfstar.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string"


def trie_of(conversations):
    """Rows of the trie; ``conversations`` maps ids to lists of (role, text)."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])), *sums[node],
                   hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def check(spark, conversations, **options):
    rows = [(i, n, role, text) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS), ids, **options).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == trie_of(conversations)


def test_trie_of_many_lengths_over_several_bands(spark):
    rng = random.Random(3)
    conversations = {-7: [], 10_000: [], 20_001: []}
    for i in range(120):
        begun = rng.choice(list(conversations.values()))
        turns = begun[:rng.randint(0, len(begun))] + [(rng.choice(["user", "assistant"]), "é" * rng.randint(0, 3)) for _ in range(rng.randint(0, 20))]
        conversations[rng.choice([i, 9_000 + 37 * i])] = turns
    assert max(map(len, conversations.values())) > 27
    check(spark, conversations, band=3)


def test_long_conversation(spark):
    long = [("user", str(i % 7)) for i in range(150)]
    check(spark, {1: long, 2: long[:140], 3: long[:64], 4: long[:8] + [("user", "x")]})


def test_nulls_repeated_rows_and_empty_table(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, "b"), (2, 5, "user", "a"), (2, 9, "", "b"), (3, 1, "user", None), (3, 1, "user", None),
            (None, 0, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS)).select("conv_id", "depth", "n_convs").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 3), (1, 1, 2), (1, 2, 2), (3, 1, 1), (3, 2, 1)]
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_join_with_hot_and_rare_keys(spark):
    rows = spark.createDataFrame([(1, i) for i in range(90)] + [(k, k) for k in range(2, 12)] + [(None, 0), (99, 0)], "k int, v int")
    table = spark.createDataFrame([(1, "hot", 90)] + [(k, "rare", 1) for k in range(2, 12)], "k int, name string, n long")
    joined = join_counted(rows, table, ["k"], "n", hot_keys=10)
    assert sorted(joined.groupBy("name").count().collect()) == [("hot", 90), ("rare", 10)]
    assert joined.columns == ["k", "v", "name"]
