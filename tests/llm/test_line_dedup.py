"""Repeated lines against a plain count over all documents."""

from collections import defaultdict

import pytest

from halfstar.llm import line_dedup
from halfstar.llm.line_dedup import drop_repeated_lines, filter_bits


def key_of(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def brute_force(rows, min_documents=3):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key_of(x)) < 20 or len(holders[k]) < min_documents or max(holders[k]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def found(df, **options):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(df, **options).collect()}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_brute_force_on_tables(spark, request, which):
    df = spark.read.parquet(f"{request.getfixturevalue(which)}/documents.parquet")
    expected = brute_force([tuple(r) for r in df.select("doc_id", "text").collect()])
    assert any(x[2] for x in expected.values())
    assert found(df) == expected


def test_edges_of_the_rule(documents):
    line = "exactly twenty chars"
    rows = list(enumerate([line, f" {line.upper()}\t\r", f"{line}\n{line}\nown", f"{line[:-1]}\n{line}", None, "", "\n\n",
                           "ñ" * 19, "ñ" * 19, "ñ" * 19, "ñ" * 20, "ñ" * 20, "x\n" + "ñ" * 20, "Ñ" * 20]))
    for least in (2, 3, 4):
        assert found(documents(rows), min_documents=least) == brute_force(rows, least)


def test_null_ids_clashing_columns_and_empty_table(documents):
    line = "a line that is repeated in all of them"
    df = documents([(1, line), (2, line), (None, line), (3, line)]).selectExpr("*", "'x' as n_lines", "'y' as line")
    rows = drop_repeated_lines(df).collect()
    assert sorted((str(r["doc_id"]), r["text"], r["line"]) for r in rows) == [
        ("1", "", "y"), ("2", "", "y"), ("3", line, "y"), ("None", line, "y")]
    assert drop_repeated_lines(documents([])).count() == 0


def test_filter_follows_the_number_of_lines(documents, monkeypatch):
    assert filter_bits(0) == filter_bits(1000) == 1 << 27
    assert filter_bits(50_000_000) == 1 << 29
    assert filter_bits(10**12) == 1 << 30
    # Another size, and one that every line overfills, give the same result.
    rows = [(i, f"a line that is found in {i % 40} documents\nonly document {i} has this line") for i in range(100)]
    for bits in (1 << 19, 1 << 28):
        monkeypatch.setattr(line_dedup, "LEAST_BITS", bits)
        monkeypatch.setattr(line_dedup, "MOST_BITS", bits)
        assert found(documents(rows)) == brute_force(rows)
