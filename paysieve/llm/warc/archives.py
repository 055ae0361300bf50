"""Write pages to deduplicated WARC files and read WARC files into DataFrames."""

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import TypeVar
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paysieve.llm import blobs
from paysieve.llm.side_tables import SideTable
from paysieve.llm.warc.records import (
    Record,
    serialize_record,
    read_records,
    format_sha1_digest,
)
from paysieve.llm.workers import MAX_SLICE_SIZE, Batches, map_batches, slice_batches
from paysieve.runtime import files
from paysieve.runtime.workspace import materialize

FILE_BYTES = 32 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_ROW_BYTES = 512

Item = TypeVar("Item")


def write_archives(
    pages_df: DataFrame,
    directory: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files in a new ``directory``.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the highest ``page_id`` is written as a response record and the rest as revisit
    records. Null ids sort lowest, and all rows tied for the highest id are written as responses. Control characters
    and spaces in ``url`` are percent-encoded, and a null URL becomes ``about:blank``. Other columns are ignored.

    Returns each file's ``path`` and number of ``records``. Empty input produces no files.
    """
    spark = pages_df.sparkSession
    directory = files.qualified(spark, directory)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        gzip_members = (
            _pack_page(page, warc_date)
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for file_members in _batch_by_size(gzip_members, len, file_bytes):
            filename = blobs.write_blob(directory, ".warc.gz", b"".join(file_members))
            yield pa.RecordBatch.from_pylist(
                [{"file": filename, "records": len(file_members)}]
            )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    digest = F.unhex(F.sha2("payload", 256))
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(digest.alias("digest"))
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct("page_id", "url")).alias("last"),
        )
        .where("copies > 1")
        .select(
            "digest",
            F.col("last.page_id").alias("original_id"),
            F.col("last.url").alias("original_url"),
        )
    )
    joined_df = SideTable(originals_df).attach(payloads_df, digest=digest)
    blobs.commit_manifest(
        map_batches(joined_df, write_partition, "file string, records long"), directory
    )
    return blobs.read_manifest(spark, directory).select(
        F.concat(F.lit(f"{directory}/"), "file").alias("path"), "records"
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a directory, including those from other writers."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(directory).select("path")


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Read the files listed in ``path`` into one ``RECORD_SCHEMA`` row per record.

    Each task streams one file at a time. A record with an invalid length, checksum or digest gets an ``error`` and no
    payload, and does not affect subsequent records. Null paths and empty files produce no rows.
    """

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with blobs.open_blob(path) as stream:
                yield from (
                    _record_to_row(path, record) for record in read_records(stream)
                )

    def read_partition(batches: Batches) -> Batches:
        for rows in _batch_by_size(
            iter_rows(batches),
            lambda row: _ROW_BYTES + len(row["payload"] or b""),
            MAX_SLICE_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return map_batches(
        blobs.repartition_files(archives_df.select("path").dropna()),
        read_partition,
        from_arrow_schema(RECORD_SCHEMA),
    )


def index_records(records_df: DataFrame) -> DataFrame:
    """Replace each payload with its size in ``payload_bytes`` and resolve revisit records.

    A revisit gets the payload size of the response it references, and that response's page id as ``refers_to``. If
    the input has no valid response with a matching record id and digest, the revisit gets an ``error`` instead.
    """
    index_df = materialize(
        records_df.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids_df = (
        index_df.where(is_revisit)
        .select(F.col("refers_to_record").alias("record_id"))
        .distinct()
    )
    responses_df = (
        index_df.where((F.col("record_type") == "response") & F.isnull("error"))
        .join(referenced_ids_df, "record_id", "left_semi")
        .groupBy("record_id", "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
    )
    join_keys = {
        "record_id": F.when(is_revisit, F.col("refers_to_record")),
        "payload_digest": F.col("payload_digest"),
    }
    resolved_cols = {
        "payload_bytes": F.when(is_revisit, F.col("full_bytes")).otherwise(
            F.col("payload_bytes")
        ),
        "error": F.coalesce(
            "error",
            F.when(
                is_revisit & F.isnull("full_bytes"), "the revisited response is missing"
            ),
        ),
    }
    return (
        SideTable(responses_df)
        .attach(index_df, **join_keys)
        .withColumns(resolved_cols)
        .drop("full_bytes")
    )


def _pack_page(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    url = _target_uri(page["url"])
    digest = format_sha1_digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], url, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] in (None, page["page_id"]):
        return serialize_record(fields, http_header + payload)
    original_url = _target_uri(page["original_url"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            page["original_id"], original_url, digest, warc_date
        ),
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": warc_date,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _target_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _record_to_row(path: str, record: Record) -> dict:
    get_field = record.fields.get
    return {
        "path": path,
        "offset": record.offset,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": (
            int(get_field("page-id"))
            if get_field("page-id", "").removeprefix("-").isdecimal()
            else None
        ),
        "payload_digest": get_field("warc-payload-digest"),
        "refers_to_record": get_field("warc-refers-to"),
        "payload": record.payload,
        "error": record.error,
    }


def _batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
