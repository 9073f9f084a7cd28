"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 31
_READ_BYTES = 1 << 14


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from ``key_parts``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def labelled_digest(content: bytes) -> str:
    """Return the digest of ``content`` in the ``sha256:<hex>`` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip one record, omitting ``None`` headers and adding the length and digest of ``block``."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join((f"WARC/1.1\r\n{header_text}\r\n".encode(), block, b"\r\n\r\n")),
        level,
        _GZIP_WBITS,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def read_records(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield ``(offset, headers, block)`` for each record in ``file``. Raise on a corrupt or truncated record."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        compressed_size = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"The record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            compressed_size += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data if decompressor.eof else file.read(_READ_BYTES)
            )
        headers, body = split_message(b"".join(chunks))
        block = body[: int(headers["content-length"])]
        if headers["warc-block-digest"] != labelled_digest(block):
            raise ValueError(f"The record at byte {offset} does not match its digest")
        yield offset, headers, block
        offset += compressed_size
