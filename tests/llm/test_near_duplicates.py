"""Near-duplicate groups against all pairs compared by brute force."""

import random
import re
from itertools import combinations

import pytest

from halfstar.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent=80):
    """Every pair with a common shingle, compared exactly and merged."""
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for a, b in {p for ids in holders.values() for p in combinations(sorted(ids), 2)}:
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def found(df, **options):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(df, **options).collect()}


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_brute_force_on_tables(spark, request, which):
    df = spark.read.parquet(f"{request.getfixturevalue(which)}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]
    assert found(df, shingle_words=4) == brute_force(rows, 4)


def test_chains_copies_and_short_texts(documents):
    """Made-up texts: chains of small edits, exact copies, texts of few words and none."""
    random.seed(3)
    words = [f"w{i}" for i in range(5000)]
    rows = ["", None, " \n\t", "one", "ONE", "one two", "one two three", "x" * 100_000]
    for _ in range(6):
        text = random.choices(words, k=120)
        for _ in range(8):
            rows.append(" ".join(text))
            at = random.randrange(100)
            text = text[:at] + random.choices(words, k=2) + text[at + 2:]
        rows.append(" ".join(text).upper())
    random.shuffle(rows)
    pairs = list(enumerate(rows))
    for size in (4, 5):
        assert found(documents(pairs), shingle_words=size) == brute_force(pairs, size)


def test_links_between_inner_members_of_a_large_bucket(documents):
    """Many texts share most of their runs with a common core, each pair a little differently."""
    random.seed(5)
    core = [f"c{i}" for i in range(200)]
    rows = [" ".join(core[:150 + 2 * k] + [f"t{k}-{j}" for j in range(10 + k)]) for k in range(25)]
    pairs = list(enumerate(random.sample(rows, len(rows))))
    assert found(documents(pairs)) == brute_force(pairs, 5)


def test_null_ids_and_empty_table(documents):
    text = "a b c d e f g h"
    rows = near_duplicates(documents([(None, text), (4, text), (9, text), (None, text)])).collect()
    assert sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in rows) == [
        ("4", 4, True), ("9", 4, False), ("None", None, True), ("None", None, True)]
    assert near_duplicates(documents([])).count() == 0
