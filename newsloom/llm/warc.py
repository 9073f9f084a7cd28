"""Write web pages to sharded, byte-for-byte reproducible WARC archives and read them back."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.functions.expressions import nested_literal
from newsloom.jvm import qualify_path
from newsloom.llm.rows import count_below
from newsloom.llm.shard_files import (
    prepare_output_folder,
    commit_manifest,
    new_file,
    open_file,
    read_repartitioned_manifest,
)
from newsloom.llm.warc_records import (
    compress_record,
    labelled_digest,
    read_records,
    record_id,
    split_message,
)
from newsloom.llm.words import BATCH_BYTES, limit_arrow_batch_size
from newsloom.operators.ranking import with_running_total
from newsloom.operators.shaping import collect_if_small
from newsloom.workspace import materialize, temporary_tables

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Approximate size of a record's headers, excluding the URL.
_HEADER_BYTES = 500
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SORT_KEYS = ("page_id", "url", "digest")

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "sha256": pa.string()}
    | dict.fromkeys(
        ["n_records", "n_bytes", "first_page_id", "last_page_id"], pa.int64()
    )
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["page_id", "refers_to", "payload_bytes", "offset"], pa.int64())
    | dict.fromkeys(["url", "record_type", "payload_digest", "file"], pa.string())
    | {"payload": pa.binary()}
)
_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class WarcLayout:
    """Archive settings. Each task writes about ``shard_bytes`` of records, in files up to ``file_bytes`` compressed.

    Pages have no capture timestamp, so all records use ``captured_at``. The current time would break reproducibility.
    """

    shard_bytes: int = 64 << 20
    file_bytes: int = 16 << 20
    min_revisit_bytes: int = 100
    compression_level: int = 6
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row in ascending ID order and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ID is written as a response record and the
    rest as revisit records. Rows that share that ID or have a null ID are also responses, and null IDs sort first.

    Null html becomes an empty payload, and a null url omits the target URI. Spaces and control characters in URLs are
    percent-encoded. A record larger than ``file_bytes`` gets its own file. Empty input gives an archive with no files.
    """
    spark = pages.sparkSession
    folder = prepare_output_folder(spark, folder)
    limit_arrow_batch_size(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    pages = pages.withColumns(
        {"digest": F.sha2("payload", 256), "n_bytes": F.octet_length("payload")}
    )
    with temporary_tables(spark):
        records = materialize(pages.groupBy(*_SORT_KEYS, "n_bytes").count(), "records")
        large = records.where(F.col("n_bytes") >= layout.min_revisit_bytes).dropna(
            subset="page_id"
        )
        groups = large.groupBy("digest").agg(
            F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")
        )
        # Join only duplicated payloads. Materializing them tells Spark whether the table is small enough to broadcast.
        originals = materialize(groups.where("n > 1").drop("n"), "originals")
        payload = F.when(F.isnull("original"), F.col("payload"))
        deduplicated = _with_original(pages, originals).withColumn("payload", payload)
        sharded = _partition_by_shard(
            deduplicated, _assign_shards(_with_original(records, originals), layout)
        )
        return commit_manifest(
            sharded.mapInArrow(
                partial(_write_shard, folder, layout),
                from_arrow_schema(_MANIFEST_SCHEMA),
            ),
            folder,
        )


def _with_original(pages: DataFrame, originals: DataFrame) -> DataFrame:
    original = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first"))
    return (
        pages.join(originals, "digest", "left")
        .withColumn("original", original)
        .drop("first")
    )


def _assign_shards(records: DataFrame, layout: WarcLayout) -> DataFrame:
    """Return the sort key (``order``) and ``shard`` of each distinct record.

    Records are assigned by their cumulative start offset, so only a shard's last record can push it over the limit.
    """
    payload_bytes = F.when(
        F.isnull("original"), F.col("n_bytes").cast("bigint")
    ).otherwise(0)
    size = F.col("count") * (
        payload_bytes + F.zeroifnull(F.octet_length("url")) + _HEADER_BYTES
    )
    record_sizes = records.select(
        size.alias("size"), F.struct(*_SORT_KEYS).alias("order")
    )
    shard = F.expr(f"(total - size) DIV {layout.shard_bytes}").cast("int")
    return with_running_total(record_sizes, "size", "order", "total").select(
        "order", shard.alias("shard")
    )


def _partition_by_shard(pages: DataFrame, assignments: DataFrame) -> DataFrame:
    """Repartition ``pages`` into one sorted partition per ``shard``.

    If the shard boundaries are small enough to broadcast, each page's shard is looked up map-side. Otherwise pages are
    joined to ``assignments``, which gives the same shards but shuffles the payloads a second time.
    """
    upper_bounds = assignments.groupBy("shard").agg(F.max("order").alias("order"))
    collected = collect_if_small(upper_bounds)
    if collected is None:
        (max_shard,) = upper_bounds.agg(F.max("shard")).first()
        sharded = (
            pages.withColumn("order", F.struct(*_SORT_KEYS))
            .join(assignments, "order")
            .drop("order")
        )
    else:
        bounds = nested_literal(
            collected.sort_by("shard").to_pylist(),
            f"array<{upper_bounds.schema.simpleString()}>",
        )
        max_shard = max(collected["shard"].to_pylist(), default=0)
        sharded = pages.withColumn(
            "shard",
            bounds["shard"][
                count_below(bounds["order"], len(collected), F.struct(*_SORT_KEYS))
            ],
        )
    return sharded.repartitionById(max_shard + 1, "shard").sortWithinPartitions(
        *_SORT_KEYS
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response or revisit record from the committed files, validating sizes and digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null ``payload``, and
    ``refers_to`` holds the ID of the original page. ``file`` and ``offset`` locate the record's gzip member.
    """
    read_partition = partial(_read_files, qualify_path(spark, folder))
    return read_repartitioned_manifest(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _compress_page(page: dict, occurrence: int, date: str, level: int) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(
            page["page_id"], page["url"], page["digest"], occurrence
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(
                original["page_id"], original["url"], page["digest"], 0
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return compress_record(
        headers,
        _HTTP_HEAD.format(page["n_bytes"]).encode() + (page["payload"] or b""),
        level,
    )


def _compress_info(filename: str, date: str, level: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(filename, date),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return compress_record(
        headers, b"software: newsloom\r\nformat: WARC File Format 1.1\r\n", level
    )


def _escape_uri(url: str | None) -> str | None:
    return url and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _write_shard(folder: str, layout: WarcLayout, batches: _Batches) -> _Batches:
    date = layout.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    level = layout.compression_level
    pages = (page for batch in batches for page in batch.to_pylist())
    records = (
        (page, _compress_page(page, occurrence, date, level))
        for _, group in groupby(
            pages, lambda page: (page["page_id"], page["url"], page["digest"])
        )
        for occurrence, page in enumerate(group)
    )
    page, record = next(records, (None, b""))
    for file_index in count():
        if page is None:
            return
        filename = f"pages-{page['shard']:07d}-{file_index:05d}.warc.gz"
        entry = {"file": filename, "n_records": 0, "first_page_id": page["page_id"]}
        with new_file(folder, filename) as sink:
            warcinfo = _compress_info(filename, date, level)
            checksum, size = hashlib.sha256(warcinfo), sink.write(warcinfo)
            while page and (
                not entry["n_records"] or size + len(record) <= layout.file_bytes
            ):
                checksum.update(record)
                size += sink.write(record)
                entry |= {
                    "n_records": entry["n_records"] + 1,
                    "last_page_id": page["page_id"],
                }
                page, record = next(records, (None, b""))
        yield pa.RecordBatch.from_pylist(
            [entry | {"sha256": checksum.hexdigest(), "n_bytes": size}],
            _MANIFEST_SCHEMA,
        )


def _describe_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = split_message(block)
    is_response = headers["warc-type"] == "response"
    if is_response and labelled_digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) and int(headers[name])
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "refers_to": refers_to,
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
    }


def _read_files(folder: str, batches: _Batches) -> _Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, buffered_bytes = [], 0
        with open_file(folder, entry["file"]) as file:
            if file.size() != entry["n_bytes"]:
                raise ValueError(f"{entry['file']} is not as long as the manifest says")
            for offset, headers, block in read_records(
                pa.input_stream(file, compression=None, buffer_size=1 << 20)
            ):
                if headers["warc-type"] != "warcinfo":
                    rows.append(
                        _describe_record(headers, block)
                        | {"file": entry["file"], "offset": offset}
                    )
                    buffered_bytes += len(block)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
