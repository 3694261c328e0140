"""Token records and packed sequences: exact round trips against whole-text encoding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from halfstar.llm import queries
from halfstar.llm.packing import pack_pieces, sequence_tokens, token_pieces
from halfstar.llm.token_records import payload_of, read_index, read_token_records, record, write_token_records
from halfstar.llm.tokens import TextTokenizer
from halfstar.workspace import Workspace

TEXTS = ["it's, isn't. Don't!x 1,2.3", "a <|endoftext|> b, c", "  two  spaces \n\n x\t\ty ", None, "", "\n", " \n a", "é, ñ. a  b  c ,",
         "日本語、テスト. é ,", "x \r\n y\r\n", "Word WORD word  word  word", "ab" * 20_000, "tok en " * 9000, "ΑΣ ΑΣ."]


def encoded(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_mix_of_white_space_is_encoded_like_the_whole_text(name):
    rng = random.Random(1)
    parts = ["a", "b", "Hello", "é", "你", "'s", "1", "23", ",", ".", "!", "-", "ß", "\u200b", "\x1c", *" \n\t\x0b\r", "  ", "\r\n",
             *"\xa0\x85\u1680\u2003\u2009\u2028\u202f\u205f\u3000"]
    texts = ["a \xa0 \xa0 b", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(8000))]
    ids, bounds = TextTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(pa.array(texts))
    assert [[*ids[a:b].tolist(), 0] for a, b in zip(bounds[:-1], bounds[1:])] == encoded(name, texts, 0)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_records_of_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    expected, start = {}, 0
    for row, ids in zip(rows, encoded("byte_bpe_50k.json", [r["text"] for r in rows], 0)):
        expected[row["doc_id"]] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.token_records(spark, folder).collect()} == expected


def test_records_of_unusual_texts_and_ids(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for n, rows in enumerate(([*enumerate(TEXTS), (3, "again"), (None, "no id")], [])):
        folder = Workspace(spark).path("records")
        write_token_records(documents(rows), folder, path)
        found = read_token_records(read_index(spark, folder).orderBy("n_tokens"), folder).collect()
        ids = encoded("byte_bpe_50k.json", [t for _, t in rows], 0)
        assert sorted((str(r["doc_id"]), crc(np.frombuffer(r["ids"], "<u4"))) for r in found) == \
            sorted((str(d), crc(x)) for (d, _), x in zip(rows, ids))


def test_damaged_record_is_noticed():
    framed = record(b"some ids")
    assert payload_of(framed) == b"some ids"
    for at in range(len(framed)):
        with pytest.raises(ValueError):
            payload_of(framed[:at] + bytes([framed[at] ^ 1]) + framed[at + 1:])


def check_places(rows, capacity=4096):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_packing_of_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected, total = {}, 0
    for row, ids in zip(rows, encoded("word_bpe_49k.json", [r["text"] for r in rows], 1)):
        total += len(ids)
        for n, at in enumerate(range(0, len(ids), 4096)):
            expected[row["doc_id"], n] = (at, len(ids[at:at + 4096]), crc(ids[at:at + 4096]))
    found = queries.packed_sequences(spark, folder).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in found} == expected
    assert len(found) == len(expected)
    assert check_places(found) <= 1.02 * total / 4096 + 1


def test_packing_in_many_groups_and_sequences_of_ids(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*enumerate(TEXTS), (None, "no id"), (None, "no id"), *((100 + i, "some words here " * (i % 90)) for i in range(600))]
    packed = pack_pieces(token_pieces(documents(rows), path, max_tokens=512), 512, group_pieces=100).cache()
    found = packed.collect()
    n = check_places(found, 512)
    assert n <= 1.05 * sum(r["length"] for r in found) / 512 + 1
    sequences = sequence_tokens(packed).collect()
    assert len(sequences) == n
    joined = {(r["doc_id"], r["piece"]): bytes(r["ids"]) for r in found}
    for s in sequences:
        assert bytes(s["ids"]) == b"".join(joined[p["doc_id"], p["piece"]] for p in s["pieces"])
    assert pack_pieces(token_pieces(documents([]), path)).count() == 0


@pytest.mark.parametrize("length, fitting", [(300, 1), (200, 2)])
def test_packing_pieces_that_never_fill_a_sequence(spark, length, fitting):
    pieces = spark.range(1000).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", f"{length}L AS length")
    found = pack_pieces(pieces, 512, group_pieces=100).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(1000))
    assert check_places(found, 512) <= 1000 / fitting + 20
