import gzip
import hashlib
from pathlib import Path

from pettyledger.llm import warc

LONG = "<p>é</p>" * 200
PAGES = [(1, "https://a.example/1", LONG), (2, "https://a.example/2 x\r\ny", "short"), (3, None, None), (4, "u", "short"),
         (5, "u", LONG), (9, "u", LONG), (9, "u", LONG), (70, "u", "é\r\n\r\nWARC/1.1\r\n" * 9000), (None, "u", LONG)]


def store(spark, tmp_path, partitions=3):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(partitions)
    warc.write_archives(df, str(tmp_path), shard_bytes=20_000, file_bytes=600)
    return {p.name: p.read_bytes() for p in Path(tmp_path).glob("*.warc.gz")}


def test_round_trip_with_revisits(spark, tmp_path):
    store(spark, tmp_path)
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        for row in (r for r in rows if r.page_id == page_id):
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            refers_to = 9 if page_id in (1, 5) else None
            assert (row.record_type, row.refers_to) == ("revisit" if refers_to else "response", refers_to)
            assert row.payload == (None if refers_to else payload)


def test_files_are_the_same_for_any_partitioning_and_listed_with_digests(spark, tmp_path):
    first, second = store(spark, tmp_path / "a", 1), store(spark, tmp_path / "b", 7)
    assert first == second and len(first) > 3
    manifest = spark.read.parquet(f"{tmp_path}/a/manifest").collect()
    assert {r.file: r.sha256 for r in manifest} == {n: hashlib.sha256(b).hexdigest() for n, b in first.items()}
    assert sum(r.n_records for r in manifest) == len(PAGES)
    assert not list((tmp_path / "a").glob(".pages*"))
    assert all(gzip.decompress(b).startswith(b"WARC/1.1\r\nWARC-Type: re") for b in first.values())


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 0
