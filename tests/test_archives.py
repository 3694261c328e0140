"""Lines of zip archives, whole and damaged. The archives and the damage are made up for the tests."""

import io
import zipfile

import pytest

from halfstar.plans.data_jobs import ingest_drop_archives
from halfstar.sources import archives

GOOD = b"# made up\n1::2::3.5::1000000000\nbad line\r\n3::4::5::1000000001"


def write_archive(folder, name, content, cut=None, member=None):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as target:
        target.writestr(member or name, content)
        target.writestr("README", "not read")
    data = bytearray(packed.getvalue())
    if cut == "half":
        data = data[:len(data) // 2]
    elif cut == "inside":
        data[60] ^= 0xFF
    (folder / f"{name}.zip").write_bytes(bytes(data))


def test_lines_over_several_pieces(spark, tmp_path, monkeypatch):
    lines = [f"{i}é" * (i % 5) for i in range(300_000)]
    write_archive(tmp_path, "long", "\n".join(lines).encode())
    write_archive(tmp_path, "empty", b"")
    write_archive(tmp_path, "other", b"x", member="different")
    found = archives.zip_member_lines(spark, str(tmp_path)).orderBy("archive", "line_no").toPandas()
    assert found["line"].tolist() == ["", *lines]
    assert found["line_no"].tolist() == [1, *range(1, len(lines) + 1)]


def test_damage_stays_with_its_line_or_archive(spark, tmp_path):
    write_archive(tmp_path, "a", GOOD)
    write_archive(tmp_path, "b", GOOD, "half")
    write_archive(tmp_path, "c", GOOD.replace(b"1::2", b"\xff1::2"))
    write_archive(tmp_path, "d", GOOD * 50, "inside")
    found = sorted(archives.damaged_member_lines(spark, str(tmp_path)).collect())
    assert [tuple(r)[2:] for r in found if r["member"] in "bd"] == [(0, None, "unreadable")] * 2
    assert [r["problem"] for r in found if r["member"] == "c"] == [None, "encoding", None, None]
    ratings = ingest_drop_archives(spark, str(tmp_path))
    assert sorted(map(tuple, ratings.collect())) == [("a", 2, 1, 2, 3.5, 1000000000), ("a", 4, 3, 4, 5.0, 1000000001), ("c", 4, 3, 4, 5.0, 1000000001)]


def test_strict_reading_fails_on_damage(spark, tmp_path):
    write_archive(tmp_path, "c", b"\xff")
    with pytest.raises(Exception, match="not UTF-8"):
        archives.zip_member_lines(spark, str(tmp_path)).collect()
