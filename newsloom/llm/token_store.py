"""Store a corpus as one stream of token ids, with random access to any token without decoding its neighbours.

Each file holds the token ids of complete documents as directly addressable codes, followed by a document index in
Arrow stream format. The manifest records each file's start offset in the token stream.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.jvm import qualify_path
from newsloom.llm.addressable_codes import (
    CHUNK_WIDTHS,
    CodeReader,
    check_widths,
    encode,
)
from newsloom.llm.rows import KeyRanges
from newsloom.llm.shard_files import (
    prepare_output_folder,
    commit_manifest,
    new_file,
    open_file,
    read_manifest,
    read_repartitioned_manifest,
)
from newsloom.llm.token_ids import ID_BYTES, ID_TYPE, token_ids
from newsloom.llm.vocabularies import BYTE_BPE
from newsloom.llm.words import from_byte_buffers, to_byte_buffers
from newsloom.operators.ranking import with_running_total
from newsloom.workspace import materialize, temporary_tables

FILE_TOKENS = 1 << 23

_TOKENS_PER_READ = 1 << 20
_Batches = Iterator[pa.RecordBatch]


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str = BYTE_BPE,
    n_shards: int | None = None,
    file_tokens: int = FILE_TOKENS,
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> DataFrame:
    """Tokenize and write ``(doc_id, text)`` in ``doc_id`` order; return ``(file, n_docs, n_tokens, n_bytes, start)``.

    Each document ends with ``end_id``; a null or empty text is stored as just that token. Rows with a null ``doc_id``
    sort first, and rows with the same ``doc_id`` are all kept, ordered by text. Each of the ``n_shards`` tasks rolls
    over to a new file at the first document boundary at or after a multiple of ``file_tokens``. Documents are never
    split, so a task holds a full text and its token ids in memory regardless of length. Empty input produces a store
    with no data files.
    """
    check_widths(widths)
    spark = docs.sparkSession
    folder = prepare_output_folder(spark, folder)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Shuffle before tokenizing, since token ids are larger than the text.
    sorted_docs = KeyRanges.of(docs, "doc_id", n_shards).sort(docs, "doc_id", "text")
    encoded = sorted_docs.select(
        "shard", "doc_id", token_ids(spark, "text", end_id, tokenizer).alias("ids")
    )
    write_fn = partial(_write_shard, folder, file_tokens, widths)
    with temporary_tables(spark):
        files = materialize(
            encoded.mapInArrow(
                write_fn, "file string, n_docs long, n_tokens long, n_bytes long"
            ),
            "files",
        )
        end_offsets = with_running_total(files, "n_tokens", "file", "start")
        return commit_manifest(
            end_offsets.withColumn("start", F.col("start") - F.col("n_tokens")), folder
        )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per stored document. ``start`` is its offset in the token stream."""
    read_fn = partial(_read_documents, qualify_path(spark, folder))
    return read_repartitioned_manifest(spark, folder).mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct, in-range ``position``, read directly from its file."""
    spark = positions.sparkSession

    def get_bucket(position):
        return F.call_function("div", position, F.lit(_TOKENS_PER_READ))

    first = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    files = read_manifest(spark, folder).withColumn(
        "stretch", F.explode(F.sequence(get_bucket(first), get_bucket(last)))
    )
    requested = (
        positions.select(F.col("position").cast("bigint"))
        .distinct()
        .withColumn("stretch", get_bucket("position"))
    )
    matched = (
        requested.join(files, "stretch")
        .filter(F.col("position").between(first, last))
        .sortWithinPartitions("position")
    )
    read_fn = partial(_read_tokens, qualify_path(spark, folder))
    return matched.select("file", "start", "position").mapInArrow(
        read_fn, "position long, token_id long"
    )


def _runs(
    doc_lengths: np.ndarray, base_offset: int, bucket_size: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(bucket, start, end)`` per range of documents starting in the same bucket of ``bucket_size`` tokens."""
    buckets = (base_offset + np.cumsum(doc_lengths) - doc_lengths) // bucket_size
    starts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
    return zip(buckets[starts].tolist(), starts, [*starts[1:], len(doc_lengths)])


def _write_shard(
    folder: str, file_tokens: int, widths: Sequence[int], batches: _Batches
) -> _Batches:
    def split_by_file() -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
        token_offset = 0
        for batch in batches:
            data, offsets = to_byte_buffers(batch["ids"])
            doc_lengths = np.diff(offsets) // ID_BYTES
            doc_index = pa.record_batch(
                {"doc_id": pa.concat_arrays([batch["doc_id"]]), "n_tokens": doc_lengths}
            )
            for file_number, start, end in _runs(
                doc_lengths, token_offset, file_tokens
            ):
                name = f"tokens-{batch['shard'][0].as_py():07d}-{file_number:07d}.dac"
                yield name, doc_index[start:end], data[offsets[start] : offsets[end]]
            token_offset += int(doc_lengths.sum())

    for name, file_parts in groupby(split_by_file(), lambda part: part[0]):
        _, index_batches, ids = zip(*file_parts)
        doc_index, ids = pa.concat_batches(index_batches), np.concatenate(ids).view(
            ID_TYPE
        )
        with new_file(folder, name) as sink:
            sink.writelines(encode(ids, widths))
            with pa.ipc.new_stream(sink, doc_index.schema) as stream:
                stream.write_batch(doc_index)
            n_bytes = sink.tell()
        yield pa.record_batch(
            {
                "file": [name],
                "n_docs": [len(doc_index)],
                "n_tokens": [len(ids)],
                "n_bytes": [n_bytes],
            }
        )


def _read_documents(folder: str, batches: _Batches) -> _Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(folder, entry["file"]) as file:
            reader = CodeReader(file)
            doc_index = pa.ipc.open_stream(
                file.read_at(entry["n_bytes"] - reader.end, reader.end)
            ).read_next_batch()
            doc_lengths = doc_index["n_tokens"].to_numpy()
            offsets = np.append(0, np.cumsum(doc_lengths))
            for _, start, end in _runs(doc_lengths, 0, _TOKENS_PER_READ):
                rel_offsets = offsets[start : end + 1] - offsets[start]
                ids = from_byte_buffers(
                    reader.read(int(offsets[start]), int(rel_offsets[-1])),
                    rel_offsets * ID_BYTES,
                ).cast(pa.binary())
                rows = doc_index[start:end].add_column(
                    1, "start", pa.array(entry["start"] + offsets[start:end])
                )
                yield rows.append_column("ids", ids)


def _read_tokens(folder: str, batches: _Batches) -> _Batches:
    for batch in batches:
        for (name, start), rows in groupby(
            batch.to_pylist(), lambda row: (row["file"], row["start"])
        ):
            positions = [row["position"] for row in rows]
            with open_file(folder, name) as file:
                reader = CodeReader(file)
                ids = [int(reader.read(position - start)[0]) for position in positions]
            yield pa.record_batch({"position": positions, "token_id": ids})
