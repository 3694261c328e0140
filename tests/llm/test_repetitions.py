"""Periodic runs and repeated passages against brute-force versions. All texts are made up for the tests."""

import random

import pytest

from halfstar.llm.periodic_runs import collapse_periodic_runs
from halfstar.llm.repeated_passages import remove_repeated_passages

ODD = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "            x", "été été\tété\nété été été"]


def runs_of(words, min_words=6, min_repeats=4):
    """Every stretch of each period, tried one by one."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(min_words, min_repeats * period) and not shorter:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def repetitive_texts():
    rng = random.Random(7)
    texts = []
    for _ in range(150):
        words = []
        while len(words) < rng.choice([20, 200]):
            part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, 25))]
            words += part * rng.choice([1, 1, 2, 4, 7]) + part[:rng.randint(0, len(part))]
        texts.append(" ".join(words))
    return texts + ["x " * 5000, "a b " * 3000 + "c", " ".join(map(str, range(300))) + " " + "q r s t u v w " * 40]


def test_runs_equal_brute_force(documents):
    texts = ODD + repetitive_texts()
    for row in collapse_periodic_runs(documents(texts)).collect():
        words = (texts[row["doc_id"]] or "").encode().split()
        if len(words) > 1000:
            assert len(row["runs"]) == 1
            continue
        runs = runs_of(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["text"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_more_repeats_may_be_asked_for(documents):
    text = "a b a b a b a b a b c"
    found = collapse_periodic_runs(documents([text]), min_words=3, min_repeats=5).first()
    assert [tuple(r) for r in found["runs"]] == [(0, 10, 2)] and found["text"] == "a b c"
    assert collapse_periodic_runs(documents([text]), min_repeats=6).first()["runs"] == []
    with pytest.raises(ValueError):
        collapse_periodic_runs(documents([text]), min_repeats=2)


def test_runs_keep_other_columns_and_rows(spark):
    rows = [(None, "a a a a a a", 1), (1, "a a a a a a", 2), (1, "a a a a a a", 2)]
    found = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int").withColumnRenamed("runs", "kept"))
    assert sorted(map(tuple, found.select("kept", "text").collect())) == [(1, "a"), (2, "a"), (2, "a")]
    assert collapse_periodic_runs(found.limit(0)).count() == 0


def without_repeats(documents, size):
    """``documents`` is a list of (doc_id, text)."""
    holders = {}
    for doc_id, text in documents:
        words = (text or "").split()
        for i in range(len(words) - size + 1 if doc_id is not None else 0):
            holders.setdefault(tuple(words[i:i + size]), set()).add(doc_id)
    kept = []
    for doc_id, text in documents:
        words = (text or "").split()
        gone = {j for i in range(len(words) - size + 1 if doc_id is not None else 0)
                if min(holders[tuple(words[i:i + size])]) < doc_id for j in range(i, i + size)}
        kept.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(kept, key=repr)


@pytest.mark.parametrize("size", [12, 50])
def test_removal_equals_brute_force(documents, size):
    rng = random.Random(size)
    passages = [[f"p{k}w{i}" for i in range(rng.randint(size - 2, 3 * size))] for k in range(6)]
    rows = [(None, " ".join(passages[0])), (500, None), (501, ""), (502, "short"), (503, "z " * 200), (504, "z " * 90)]
    for doc_id in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += [rng.choice("xyz") + str(rng.randint(0, 50)) for _ in range(rng.randint(0, size))]
            passage = rng.choice(passages[:1] if doc_id % 3 else passages)
            words += passage[rng.randint(0, 5):len(passage) - rng.randint(0, 5)]
        rows.append((doc_id, " ".join(words)))
    rows += [(r[0] + 1000, r[1]) for r in rows[10:40]] + rows[20:25] + [(30, "another text of " + rows[40][1])]
    found = remove_repeated_passages(documents(rows), size).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, found), key=repr) == without_repeats(rows, size)


def test_removal_keeps_other_columns(spark):
    rows = spark.createDataFrame([(2, "a b c", 7, "x"), (1, "a b c d", 8, "y")], "doc_id int, text string, n_words int, start string")
    found = remove_repeated_passages(rows, 3)
    assert sorted(map(tuple, found.select("doc_id", "text", "start", "n_words").collect())) == [(1, "a b c d", "y", 4), (2, "", "x", 3)]
    assert remove_repeated_passages(rows.limit(0), 3).count() == 0
