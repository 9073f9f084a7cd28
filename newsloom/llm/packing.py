"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so planning only needs a histogram of piece lengths, with at most
``capacity`` entries regardless of corpus size. Spark computes the histogram, ranks the pieces of each length and joins
them to the plan. Packing is therefore global and does not leave a partly filled sequence in every partition.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal, quoted
from newsloom.llm.rows import unused_column_name, with_shuffled_rank
from newsloom.llm.token_ids import ID_BYTES, count_ids, token_ids
from newsloom.llm.vocabularies import BYTE_BPE
from newsloom.session import defaults
from newsloom.workspace import materialize

SEQUENCE_TOKENS = 2048

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_PLACEMENTS_TYPE = "array<struct<length: bigint, first: bigint, last: bigint, sequence: bigint, copies: bigint, offset: bigint>>"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    tokenizer: str = BYTE_BPE,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` into ``(doc_id, piece, start, length, ids)``, appending ``eos_id`` to each document.

    Only documents longer than ``capacity`` tokens are split, and only their first piece may be partial. A null or empty
    text yields just the EOS token. Rows with duplicate or null ids are treated as ordinary documents. Each text and
    its token ids must fit in a task's memory.
    """
    encoded = docs.select(
        "doc_id", token_ids(docs.sparkSession, "text", eos_id, tokenizer).alias("ids")
    )
    last_piece = F.floor((count_ids("ids") - 1) / capacity).cast("int")
    exploded = encoded.withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
    end = count_ids("ids") - (last_piece - F.col("piece")) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int")
    )
    return exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, piece, length)``; both start at 0 and leave no gaps.

    Pieces of equal length are ordered by a hash of their id, and the sequences for each combination of lengths are
    spread evenly across the id range. Any long run of sequences is therefore representative of the whole corpus.
    Empty input returns no rows. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    # Token ids are mostly zero bytes and frequent tokens, which compress poorly without entropy coding.
    with defaults(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    lengths = pieces.select(
        F.when(F.col("length").between(1, capacity), F.col("length")).alias("length")
    )
    length_counts = dict(lengths.groupBy("length").count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces are not 1 to {capacity} tokens long"
        )

    rank_col = unused_column_name(pieces, "rank")
    placement_col = unused_column_name(pieces, "place")
    # Each combination at least halves the count of some length, so the plan's size is bounded by the capacity.
    combinations = list(plan_sequences(length_counts, capacity))
    n_sequences = sum(repeats for _, repeats in combinations)
    plan = spark.range(1).select(
        F.explode(
            nested_literal(list(_iter_placements(combinations)), _PLACEMENTS_TYPE)
        ).alias(placement_col)
    )
    ranked = with_shuffled_rank(pieces, rank_col, "length", ["doc_id", "piece"])
    placement = F.col(placement_col)
    join_condition = (F.col("length") == placement["length"]) & F.col(rank_col).between(
        placement["first"], placement["last"]
    )
    relative_rank = F.col(rank_col) - placement["first"]
    packed = ranked.join(F.broadcast(plan), join_condition).withColumns(
        {
            "sequence_id": interleave(
                placement["sequence"]
                + F.call_function("div", relative_rank, placement["copies"]),
                n_sequences,
            ),
            "offset": placement["offset"]
            + relative_rank % placement["copies"] * F.col("length"),
        }
    )
    return packed.select(*map(quoted, pieces.columns), "sequence_id", "offset")


def interleave(index: Column, total: int) -> Column:
    """Permute the indices in ``[0, total)`` so that consecutive indices are spread across the whole range.

    Uses a golden-section stride modulo ``total``, which leaves no large gaps after any number of steps.
    """
    stride = next(
        step
        for step in itertools.count(round(total * _GOLDEN_SECTION))
        if math.gcd(step, total) == 1
    )
    # Cast to decimal because the product overflows 64 bits at a few billion sequences.
    return (index.cast("decimal(19)") * stride % max(total, 1)).cast("bigint")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)``, with each document's start offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    doc_ids = F.col("parts.doc_id").alias("doc_ids")
    offsets = F.col("parts.offset").alias("offsets")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), doc_ids, offsets)
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (combination of lengths, number of sequences) pairs that together cover ``length_counts`` exactly.

    Each sequence starts with the longest remaining piece, as in Fleszar and Hindi, "New heuristics for one-dimensional
    bin-packing" (2002), and is filled to minimize slack. Subsequent sequences would get the same combination until its
    pieces run out, so they are all emitted in one step.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = Counter(
            [longest, *find_best_fit_combination(remaining, capacity - longest)]
        )
        remaining[longest] += 1
        repeats = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
        yield combination, repeats


def find_best_fit_combination(
    length_counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the lengths with the largest sum that fits ``capacity``, breaking ties in favor of earlier lengths.

    Solves subset sum with a bitset: bit ``s`` of ``sums`` is set if some of the pieces seen so far add up to ``s``.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if sums >> capacity:
            break
        for _ in range(min(count, capacity // length)):
            next_sums = (sums | sums << length) & capacity_mask
            if next_sums == sums:
                break
            steps.append((length, sums))
            sums = next_sums
    total, selected = sums.bit_length() - 1, []
    for length, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _iter_placements(
    combinations: Iterable[tuple[Counter, int]],
) -> Iterator[dict[str, int]]:
    """Yield placements mapping a length's ranks ``first`` to ``last`` to consecutive sequences, ``copies`` in each."""
    assigned_counts, sequence = Counter(), 0
    for combination, repeats in combinations:
        offset = 0
        for length, copies in combination.items():
            ranks = {
                "first": assigned_counts[length],
                "last": assigned_counts[length] + copies * repeats - 1,
            }
            yield {
                "length": length,
                **ranks,
                "sequence": sequence,
                "copies": copies,
                "offset": offset,
            }
            assigned_counts[length] += copies * repeats
            offset += copies * length
        sequence += repeats
