"""Tests for WARC I/O and the content-addressed archive. All records, pages and corrupt inputs are synthetic."""

import gzip
import hashlib
import io
import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outskirts.errors import InvalidInputError
from outskirts.llm import queries
from outskirts.llm.archive import ContentArchive, build_page_index
from outskirts.llm.warc import (
    RECORD_SCHEMA,
    header_field,
    parse_records,
    read_warc,
    write_warc,
)
from outskirts.session import create_small_dataframe
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import make_adversarial_df
from tests.toy import collect_sorted_tuples


def record(block, *headers):
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *headers,
            b"content-length:  %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def iter_gzip_members(directory):
    for path in directory.glob("part-*"):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(data)
            assert decompressor.eof
            data = decompressor.unused_data


def pages(spark, rows):
    return make_adversarial_df(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    payload = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    content_type = b"Content-Type: application/http"
    originals = [
        record(b"software: none", b"WARC-Type: warcinfo", b"X-Odd:\t\xff\r\n folded"),
        record(
            b"HTTP/1.1 200 OK\r\nDate: first\r\n\r\n" + payload,
            content_type,
            b"WARC-Payload-Digest: sha1:wrong",
        ),
        record(b"HTTP/1.1 200 OK\r\nDate: second\r\n\r\n" + payload, content_type),
        *(
            record(payload),
            record(b""),
            record(b"HTTP/1.1 304", content_type),
            record(b"x" * (17 << 20)),
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(originals[:3]))
    (tmp_path / "in/packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals[2:]))
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    for source in ("in/plain.warc", "in"):
        archive.add_records(read_warc(spark, str(tmp_path / source)))
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 3
    write_warc(archive.records(), str(tmp_path / "out"), file_bytes=4000)
    assert sorted(filter(None, iter_gzip_members(tmp_path / "out"))) == sorted(
        originals
    )


def test_write_warc_splits_files_at_size_limit(spark, tmp_path):
    rng = Random(1)
    originals = [record(rng.randbytes(rng.choice([10, 5000]))) for _ in range(300)]
    rows = list(parse_records(io.BytesIO(b"".join(originals))))
    write_warc(
        create_small_dataframe(spark, rows, RECORD_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        file_bytes=100_000,
    )
    sizes = [path.stat().st_size for path in (tmp_path / "out").glob("part-*")]
    assert max(sizes) <= 100_000 < sum(sizes) and len(sizes) < 16
    assert collect_sorted_tuples(read_warc(spark, str(tmp_path / "out"))) == sorted(
        rows
    )


def test_large_duplicates_become_revisits_of_highest_page_id(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = "<p>long</p>" * 200_000
    rows = [
        (1, "http://a.example/", large),
        (3, None, large),
        (2, "http://a.example/ \r\nWARC-Type: x", large),
    ]
    rows += [
        (None, "u", large),
        (4, "u", small),
        (5, "u", small),
        (6, "", None),
        (7, "u", ""),
        (8, "u", huge),
    ]
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.add_pages(pages(spark, [*rows, rows[0], rows[1]]))
    write_warc(archive.records(), str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc"))

    expected = set()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (None, 1, 2) else ("response", None)
        expected.add(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    actual = collect_sorted_tuples(build_page_index(records).drop("record_id"))
    assert set(actual) == expected and len(actual) == len(rows)
    uris = {uri for (uri,) in records.select(header_field("warc-target-uri")).collect()}
    assert uris == {
        "http://a.example/",
        "http://a.example/%20%0D%0AWARC-Type:%20x",
        "about:blank",
        "u",
    }


def test_payload_join_avoids_shuffling_payloads_and_handles_hot_keys(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (b"head %03d" % n, b"popular" if n % 3 == 0 else b"payload %d" % n)
        for n in range(90)
    ]
    archive = ContentArchive(spark, str(tmp_path / "it's an archive"), buckets=5)
    for batch in (rows[:50], rows[40:]):
        archive.add_records(create_small_dataframe(spark, batch, RECORD_SCHEMA))
    assert (
        archive.records()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert collect_sorted_tuples(archive.records()) == rows
    monkeypatch.setattr("outskirts.llm.archive.POPULAR_FROM", 10)
    assert collect_sorted_tuples(archive.records()) == rows
    assert not spark.catalog.listTables()


def test_detects_modified_payload(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add_records(
        create_small_dataframe(
            spark, [(b"head", b"payload"), (None, b"x"), (b"bare", None)], RECORD_SCHEMA
        )
    )
    assert collect_sorted_tuples(archive.records()) == [
        (b"bare", b""),
        (b"head", b"payload"),
    ]
    (path,) = (tmp_path / "payloads").glob("part-*")
    pq.write_table(
        pq.read_table(path).set_column(1, "payload", pa.array([b"forgery"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or changed"):
        archive.records().collect()


@pytest.mark.parametrize(
    "data",
    [b"junk\r\n", record(b"block")[:-6], b"WARC/1.1\r\nA: b\r\n\r\n", b"WARC/1.1\r\nA"],
)
def test_rejects_corrupt_files(data):
    with pytest.raises(InvalidInputError):
        list(parse_records(io.BytesIO(record(b"sound") + data)))


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.archived_pages(spark, sample_dir),
        run_sql(queries.ARCHIVED_PAGES_SQL, sample_dir),
    )


def test_archived_pages_handles_empty_input(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
