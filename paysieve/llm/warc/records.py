"""Serialize WARC records as gzip members and read them sequentially from a file."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or a digest mismatch."""


class Record(NamedTuple):
    """A record read at ``offset``, with header ``fields`` keyed by lowercase name. ``error`` is set if corrupt."""

    offset: int
    fields: Mapping[str, str]
    payload: bytes | None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block digest and length and omitting None-valued fields."""
    headers = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield verified records from a stream, holding only one in memory at a time.

    A corrupt record is yielded with its error, and reading resumes at the next gzip member that can be found.
    """
    reader = _GzipMemberReader(stream)
    resyncing = False
    while reader.begin():
        offset, fields = reader.offset, {}
        try:
            fields, block_prefix = _read_headers(reader)
            block = _read_block(reader, fields, block_prefix)
        except (CorruptRecordError, zlib.error) as error:
            # While resyncing, a candidate without a WARC header is a false match on the gzip magic bytes.
            if fields or not resyncing:
                yield Record(offset, fields, None, str(error))
            resyncing = True
            reader.search_from(offset + 1)
        else:
            resyncing = False
            yield _verify_record(offset, fields, block)


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially and on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def offset(self) -> int:
        return self._stream.tell() - len(self._pending)

    def begin(self) -> bool:
        """Start reading the next member. Return False at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._pending = self._pending or self._stream.read(_CHUNK_BYTES)
        return bool(self._pending)

    def read(self, size: int) -> bytes:
        """Return the next ``size`` decompressed bytes, or fewer if the member ends first."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            data = self._pending or self._stream.read(_CHUNK_BYTES)
            chunks.append(inflater.decompress(data, min(size, _CHUNK_BYTES)))
            if not data and not chunks[-1]:
                raise CorruptRecordError("the file ends inside a record")
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def search_from(self, offset: int) -> None:
        """Advance to the first gzip magic bytes at or after ``offset``, or to the end of the stream."""
        self._stream.seek(offset)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self._stream.read(_CHUNK_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _read_headers(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    header, separator, block_prefix = reader.read(_MAX_HEADER_BYTES).partition(
        _BLANK_LINE
    )
    if not separator or not header.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC header")
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t") for name, _, value in pairs
    }, block_prefix


def _read_block(
    reader: _GzipMemberReader, fields: Mapping[str, str], prefix: bytes
) -> bytes:
    if not fields.get("content-length", "").isdecimal():
        raise CorruptRecordError("no Content-Length")
    length = int(fields["content-length"])
    # Request one extra byte to confirm that the member ends here and to trigger zlib's CRC check.
    content = prefix + reader.read(length + len(_BLANK_LINE) + 1 - len(prefix))
    if content[length:] != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")
    return content[:length]


def _verify_record(offset: int, fields: Mapping[str, str], block: bytes) -> Record:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _matches_digest(block, fields.get("warc-block-digest")):
        return Record(offset, fields, None, "wrong block digest")
    # A revisit record's payload digest refers to a payload stored in another record.
    if fields.get("warc-type") != "revisit" and not _matches_digest(
        payload, fields.get("warc-payload-digest")
    ):
        return Record(offset, fields, None, "wrong payload digest")
    return Record(offset, fields, payload)


def _matches_digest(content: bytes, expected_digest: str | None) -> bool:
    """Check ``content`` against a base32 or hex digest. Missing digests and unsupported algorithms pass."""
    algorithm, _, value = (expected_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
