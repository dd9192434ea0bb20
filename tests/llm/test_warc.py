"""Archives give back every page, and equal tables give equal files. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from flightlens.llm import warc

DATE = "2018-01-01T00:00:00Z"
COPY, SHORT = "<p>copied</p>" * 100, "<p>short</p>"


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    made = [(i, f"http://example.org/{i}?q=é x", f"<p>{chance.random()}</p>" * chance.randint(0, 200)) for i in range(300)]
    made += [(i, None, COPY) for i in range(1000, 1100)] + [(i, "", SHORT) for i in range(2000, 2010)]
    return [*made, (1050, "again\r\nX: y", COPY), (1099, None, COPY), (3000, None, None), (3001, "u", ""), (None, "v", "no key"), (4000, "w", "x" * 2_000_000)]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, html string, digest string, shard int")


def test_round_trip(spark, rows, tmp_path):
    target = str(tmp_path / "a")
    manifest = warc.write_archives(pages(spark, rows).repartition(7), target, DATE, shard_bytes=200_000, file_bytes=20_000).collect()
    assert len(manifest) > 4 and sum(f.records for f in manifest) == len(rows)
    found = warc.read_archives(spark, target).collect()
    expected, whole = [], set()
    for key, _, html in rows:
        data = (html or "").encode()
        first = len(data) < 1000 or html != COPY or (key == 1099 and key not in whole)
        whole |= {key} if html == COPY and first else set()
        expected.append(("" if key is None else str(key), "response" if first else "revisit", data if first else None, len(data), hashlib.sha1(data).hexdigest(), None if first else "1099"))
    assert sorted(map(repr, expected)) == sorted(
        repr((r.key, r.record_type, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.refers_to)) for r in found)


def test_files_do_not_depend_on_partitions(spark, rows, tmp_path):
    contents = []
    for n in (1, 9):
        target = tmp_path / str(n)
        warc.write_archives(pages(spark, rows).repartition(n), str(target), DATE, shard_bytes=200_000, file_bytes=20_000)
        contents.append({f.name: f.read_bytes() for f in target.glob("*.gz")})
        assert not (target / "_temporary").exists()
    assert contents[0] == contents[1]


def test_incomplete_or_damaged_archives_are_errors(spark, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        warc.read_archives(spark, str(tmp_path / "none"))
    target = tmp_path / "b"
    warc.write_archives(pages(spark, rows[:5]), str(target), DATE)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows[:5]), str(target), DATE)
    file = next(target.glob("*.gz"))
    data = gzip.decompress(file.read_bytes())
    file.write_bytes(gzip.compress(data.replace(b"<p>", b"<b>", 1)))
    with pytest.raises(Exception, match="damaged"):
        warc.read_archives(spark, str(target)).collect()


def test_no_pages(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path / "e"), DATE).collect() == []
    assert warc.read_archives(spark, str(tmp_path / "e")).collect() == []
