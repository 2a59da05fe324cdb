"""A content-addressed web archive that stores each payload once and reconstructs records with a join."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.warc import RECORD_SCHEMA, header_field, build_record_header
from outskirts.llm.work import releasing_shuffles, materialize
from outskirts.session import partition_count, create_small_dataframe
from outskirts.sources.storage import StorageFolder

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
# Skew threshold: payloads shared by more records than this skip the bucketed join so they can span multiple tasks.
POPULAR_FROM = 10_000

_HEAD_SCHEMA = "head binary, address binary"
_PAYLOAD_SCHEMA = "address binary, payload binary"
_BUCKET_COUNT = "bucket-count"


class ContentArchive:
    """Two Parquet tables under one path: ``payloads``, keyed by SHA-256, and ``heads``, the verbatim record headers.

    Addresses are computed from the payload bytes, never taken from a header, and are verified on every read. Only
    one writer at a time is supported. Writes store payloads before headers and skip existing rows, so an interrupted
    job never leaves a record without its payload and is safe to retry.

    Payloads are bucketed by address, so joins never shuffle stored payloads. ``buckets`` is fixed by the first
    write and defaults to its partition count; set it higher for an archive that is expected to grow.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = StorageFolder(spark, path)
        self._wanted_buckets = buckets

    def add_records(self, records: DataFrame) -> None:
        """Append ``head`` and ``payload`` rows, deduplicating identical records. Null payloads are treated as empty."""
        records = (
            records.select("head", "payload")
            .dropna(subset="head")
            .withColumn("address", _content_address())
        )
        self._add(records, records)

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: str = UNKNOWN_DATE,
        min_revisit_bytes: int = 1000,
    ) -> None:
        """Append a record for each (``page_id``, ``url``, ``html``) row, with the UTF-8 encoded HTML as its payload.

        Among pages in this call with identical payloads of at least ``min_revisit_bytes``, the one with the largest
        id becomes a response record and the others become revisit records. A null html is treated as empty, a null
        url becomes ``about:blank``, and a null id ranks lowest. Duplicate rows produce one record, other columns
        are ignored, and empty input adds no records. Pages are never truncated.
        """
        payloads = pages.select(
            "page_id",
            "url",
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        payloads = payloads.withColumn("address", _content_address())
        captures = materialize(
            payloads.select(
                "page_id",
                _record_id(
                    F.to_json(F.struct("page_id", "url", "address", F.lit(captured_at)))
                ).alias("record_id"),
                _target_uri(F.col("url")).alias("uri"),
                "address",
                F.sha1("payload").alias("sha1"),
                F.length("payload").alias("size"),
            ),
            "captures",
        )
        originals = materialize(
            captures.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("address")
            .agg(
                F.max(F.struct("page_id", "record_id", "uri")).alias("original"),
                F.count("*").alias("copies"),
            )
            .filter("copies > 1"),
            "originals",
        )
        is_revisit = F.coalesce(
            F.col("original.record_id") != F.col("record_id"), F.lit(False)
        )
        columns = {
            "head": _build_page_header(captured_at, is_revisit),
            "address": F.when(~is_revisit, F.col("address")),
        }
        self._add(
            captures.join(originals, "address", "left").withColumns(columns), payloads
        )

    def records(self) -> DataFrame:
        """Return each record's original ``head`` and ``payload``. A missing or corrupted payload fails the job."""
        if not self._folder.has("heads"):
            return create_small_dataframe(self._spark, [], RECORD_SCHEMA)
        headers = self._heads().dropna(subset="address")
        payloads = self._payloads()
        address = F.col("address")
        hot_keys = materialize(
            headers.groupBy("address").count().filter(F.col("count") > POPULAR_FROM),
            "popular-addresses",
        )
        if hot_keys.isEmpty():
            joined = headers.join(payloads, "address", "left")
        else:
            hot_payloads = materialize(
                hot_keys.select("address").join(payloads, "address", "left"),
                "popular-payloads",
            )
            joined = headers.join(hot_keys, "address", "anti").join(
                payloads, "address", "left"
            )
            joined = joined.unionByName(headers.join(hot_payloads, "address"))
        checksum_error = F.raise_error(
            F.concat(
                F.lit("the archived payload is missing or changed: "), F.hex(address)
            )
        )
        verified_payload = F.when(
            _content_address() == address, F.col("payload")
        ).otherwise(checksum_error)
        header_only = (
            self._heads()
            .filter(address.isNull())
            .select("head", F.lit(b"").alias("payload"))
        )
        return joined.select("head", verified_payload.alias("payload")).unionByName(
            header_only
        )

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        if not self._folder.has(_BUCKET_COUNT):
            StorageFolder(self._spark, f"{self._folder.path}/payloads").create()
            self._folder.add_text(
                _BUCKET_COUNT,
                str(self._wanted_buckets or max(partition_count(payloads), 1)),
            )
        payloads = (
            payloads.filter(F.length("payload") > 0)
            .select("address", "payload")
            .dropDuplicates(["address"])
        )
        # Match shuffle partitions to the bucket count so the deduplication shuffle also buckets the payloads.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": self._folder.read_text(_BUCKET_COUNT)
        }
        with releasing_shuffles(
            self._spark, shuffle_conf
        ), self._payload_table() as table_name:
            payloads.join(self._payloads(), "address", "anti").write.insertInto(
                table_name
            )
        headers = (
            headers.select("head", "address")
            .distinct()
            .join(self._heads(), "head", "anti")
        )
        with releasing_shuffles(self._spark):
            headers.write.parquet(
                f"{self._folder.path}/heads", mode="append", compression="zstd"
            )

    def _heads(self) -> DataFrame:
        if not self._folder.has("heads"):
            return create_small_dataframe(self._spark, [], _HEAD_SCHEMA)
        return self._spark.read.schema(_HEAD_SCHEMA).parquet(
            f"{self._folder.path}/heads"
        )

    def _payloads(self) -> DataFrame:
        with self._payload_table() as table_name:
            return self._spark.table(table_name)

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register the payloads as an external table, since Spark only reads bucketing from its catalog."""
        table_name = f"payloads_{uuid.uuid4().hex}"
        buckets = int(self._folder.read_text(_BUCKET_COUNT))
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({_PAYLOAD_SCHEMA}) USING parquet OPTIONS (compression 'zstd')
                CLUSTERED BY (address) INTO {buckets} BUCKETS LOCATION {{folder}}""",
            folder=f"{self._folder.qualified_path()}/payloads",
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and SHA-1 of the payload it holds or references.

    ``refers_to`` is the page id of a revisit's response. If that response is missing, size and digest are also null.
    """
    entries = materialize(
        records.select(
            header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
        ),
        "record-index",
    )
    responses = entries.filter(F.col("record_type") == "response").drop("original_id")
    originals = responses.drop("record_type").withColumnsRenamed(
        {"record_id": "original_id", "page_id": "refers_to"}
    )
    revisits = entries.filter(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        revisits.join(originals, "original_id", "left"), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def _content_address() -> Column:
    """Return the payload's SHA-256, or null for an empty payload, which keeps all revisit records out of the join."""
    return F.when(F.length("payload") > 0, F.unhex(F.sha2("payload", 256)))


def _record_id(record_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    return F.regexp_replace(
        F.md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _build_page_header(captured_at: str, is_revisit: Column) -> Column:
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        PAGE_ID_FIELD: F.col("page_id"),
    }
    http_prefix = F.lit(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(http_prefix, F.col("size").cast("string"), F.lit("\r\n\r\n"))
    return build_record_header(
        fields, http_header, F.when(is_revisit, 0).otherwise(F.col("size"))
    )
