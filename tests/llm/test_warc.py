import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from paysieve.llm.queries import archived_pages
from paysieve.llm.warc.archives import (
    index_records,
    list_archives,
    read_archives,
    write_archives,
)
from paysieve.llm.warc.records import serialize_record, read_records, format_sha1_digest
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, load, prose, store

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_edge_case_pages():
    payloads = [
        *EDGE_CASE_TEXTS,
        WARC_LIKE_PAYLOAD,
        prose(1, 300_000),
        "same",
        "same",
        "word",
        prose(2),
        prose(2),
    ]
    pages = [
        {"page_id": n, "url": f"https://a.example/{n}", "html": text}
        for n, text in enumerate(payloads, -3)
    ]
    invalid_url_pages = [
        {"page_id": 90, "url": "x\r\nWARC-Type: é", "html": "same"},
        {"page_id": 91, "url": None, "html": "?"},
    ]
    return [
        *pages,
        *invalid_url_pages,
        pages[-1],
        pages[-2],
        dict.fromkeys(pages[0]),
        pages[0] | {"page_id": None, "html": "!"},
    ]


def resource(block):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": format_sha1_digest(block)},
        block,
    )


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_archived_pages_match_reference_sql(spark, sample_dir, data_dir):
    sample_pages = [
        page | {"page_id": page["page_id"] + 100} for page in load(sample_dir, "pages")
    ]
    store(data_dir, pages=make_edge_case_pages() + sample_pages)
    assert_matches_sql(archived_pages(spark, data_dir), archived_pages, data_dir)


def test_payloads_round_trip_in_standard_gzip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = make_edge_case_pages()
    conflicting_df = create_df(spark, "pages", pages).withColumn("payload", F.lit(1))
    archives_df = write_archives(
        conflicting_df, str(tmp_path), min_revisit_bytes=5, file_bytes=2000
    )
    archive_paths = list(tmp_path.glob("*.warc.gz"))
    assert archives_df.count() == len(archive_paths) > 2
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_paths
    )

    records_df = read_archives(list_archives(spark, str(tmp_path)))
    expected = [
        (
            (12, "revisit", b"")
            if page["page_id"] == 12
            else (page["page_id"], "response", (page["html"] or "").encode())
        )
        for page in pages
    ]
    assert_same_rows(rows(records_df, "page_id", "record_type", "payload"), expected)
    unmatched_revisits_df = index_records(records_df.filter("record_type = 'revisit'"))
    assert (
        rows(unmatched_revisits_df, "payload_bytes", "error")
        == [(None, "the revisited response is missing")] * 2
    )


# Synthetic records, deliberately corrupted.
@pytest.mark.parametrize(
    "damaged, error",
    [
        (
            replace_in_gzip_member(resource(b"middle"), b"middle", b"muddle"),
            "wrong block digest",
        ),
        (
            serialize_record(
                {"WARC-Payload-Digest": format_sha1_digest(b"other")}, b"middle"
            ),
            "wrong payload digest",
        ),
        (
            replace_in_gzip_member(resource(b"middle"), b"Length: 6", b"Length: 5"),
            "Content-Length says",
        ),
        (
            replace_in_gzip_member(
                resource(b"middle"), b"Length: 6", b"Length: " + b"9" * 30
            ),
            "Content-Length says",
        ),
        (
            replace_in_gzip_member(resource(b"middle"), b"Length: 6", b"Length: six"),
            "no Content-Length",
        ),
        (resource(b"middle")[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"not a record"), "no WARC header"),
        (b"noise \x1f\x8b\x08 more noise", "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    first = resource(b"first")
    last = resource(b"last")
    records = list(read_records(io.BytesIO(first + damaged + last)))
    assert [record.payload for record in records] == [b"first", None, b"last"]
    assert [record.offset for record in records] == [
        0,
        len(first),
        len(first + damaged),
    ]
    assert error in records[1].error


def test_reader_handles_large_records_sha256_digests_and_truncated_files():
    large_payload = random.Random(0).randbytes(3_000_000)
    sha256_record = serialize_record(
        {"warc-payload-digest": f"SHA-256:{hashlib.sha256(b'x').hexdigest()}"}, b"x"
    )
    records = list(
        read_records(
            io.BytesIO(
                resource(large_payload) + sha256_record + resource(large_payload)[:-100]
            )
        )
    )
    assert [record.payload for record in records] == [large_payload, b"x", None]
    assert records[2].error == "the file ends inside a record"
    assert list(read_records(io.BytesIO())) == []
