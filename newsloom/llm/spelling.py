"""Group spelling variants by finding words at edit distance 1 and mapping rare ones to a more frequent form.

Candidate pairs come from an asymmetric join between two disjoint chunks of the shorter word and the q-grams of the
other. A single edit changes at most one chunk and shifts the other by at most one position, so one chunk must match a
q-gram within that range (Qin, Wang, Lu, Xiao and Lin, "Efficient exact edit similarity query processing with the
asymmetric signature scheme", 2011). Q-grams at larger offsets cannot match and are never generated.

Words that share a high-frequency chunk are not joined directly. Their edit must be in the remaining substring, which
is split in half repeatedly until each q-gram matches only a few chunks.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal
from newsloom.operators.shaping import join_skewed_aggregate, union_by_name
from newsloom.workspace import materialize, materialize_steps

LETTERS = r"[A-Za-zÀ-ÿ]"

# Levenshtein distance takes quadratic time, so longer remainders are verified using their common prefix instead.
_MAX_LEVENSHTEIN_LENGTH = 64
_BUCKET_KEYS = ["hash", "before", "after", "size"]


@dataclass(frozen=True)
class SpellingRules:
    """Grouping thresholds. A word needs at least ``min_length`` code points and ``min_count`` occurrences to qualify.

    Its preferred form must be at least ``min_ratio`` times as frequent. ``crowd`` is the maximum number of chunks a
    q-gram is verified against before the bucket is split again; it affects performance only, never the result.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: float = 5
    crowd: int = 16

    def __post_init__(self):
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "A word needs at least one letter, and a form must be more frequent than its variants"
            )


def word_occurrences(
    docs: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return ``(doc_id, word)`` for each run of at least ``min_length`` ``LETTERS`` in ``text``, ASCII-lowercased.

    Null and empty texts produce no rows. Duplicate rows are not deduplicated, and null ids are passed through.
    """
    match = F.col("run")
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTERS}{{{rules.min_length},}}+"), 0
    )
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(match) == F.length(match)
    word = F.when(is_ascii, F.lower(match)).otherwise(
        F.translate(match, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each qualifying ``word`` in ``occurrences``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is a word's most
    frequent neighbour (ties go to the first in sort order), or null if that neighbour is not frequent enough. ``root``
    is the end of the ``form`` chain and identifies the group. Words are compared in full regardless of length. Null
    words are ignored, and empty input produces empty output.
    """

    def build_groups() -> DataFrame:
        counts = (
            occurrences.filter(F.length("word") >= rules.min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        words = materialize(counts.filter(F.col("n") >= rules.min_count), "words")
        edges = F.array(
            *[
                F.struct(F.col(src).alias("one"), F.col(dst).alias("other"))
                for src, dst in ("ab", "ba")
            ]
        )
        top_neighbour = F.min(F.struct((-F.col("other.n")).alias("rarity"), "other"))[
            "other"
        ]
        neighbours = (
            near_pairs(words, rules.crowd).select(F.inline(edges)).groupBy("one.word")
        )
        joined = words.join(
            neighbours.agg(F.count("*").alias("n_near"), top_neighbour.alias("best")),
            "word",
            "left",
        )
        form = F.when(F.col("best.n") >= rules.min_ratio * F.col("n"), F.col("best"))
        forms = joined.select(
            "word", "n", "n_near", form["word"].alias("form"), form["n"].alias("form_n")
        )
        return _resolve_roots(forms.fillna(0, "n_near")).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )

    return materialize_steps(occurrences.sparkSession, build_groups, "spellings")


def near_pairs(
    words: DataFrame, max_bucket_chunks: int = SpellingRules.crowd
) -> DataFrame:
    """Return one ``(a, b)`` pair of row structs for each pair of distinct ``word`` values at edit distance 1."""
    candidates = candidate_pairs(words, max_bucket_chunks)
    return (
        candidates.filter(_one_edit_apart(F.col("a_rest"), F.col("b_rest")))
        .select("a", "b")
        .distinct()
    )


def candidate_pairs(
    words: DataFrame, max_bucket_chunks: int = SpellingRules.crowd
) -> DataFrame:
    """Return ``(a, b, a_rest, b_rest)`` for row pairs whose ``word`` values match outside the two remainders.

    With ``shift`` 0, a word emits chunks, which also serve as its q-grams for words of the same length. With
    ``shift`` 1, it emits q-grams to match against words that are one code point shorter.
    """
    unsplit = words.selectExpr(
        "struct(*) AS row", "'' AS before", "word AS rest", "'' AS after"
    )
    pending = unsplit.selectExpr("*", "explode(array(0, 1)) AS shift").filter(
        "length(rest) >= shift"
    )
    completed = []
    size = F.col("size")
    needs_split = (size > 1) & (F.col("n_chunks") > max_bucket_chunks)
    while not completed or not pending.isEmpty():
        halves = _split_entries(pending)
        counts = halves.groupBy(_BUCKET_KEYS).agg(
            F.count_if(F.col("shift") == 0).alias("n_chunks"), F.count("*").alias("n")
        )
        matched = materialize(
            join_skewed_aggregate(
                halves, counts.filter("n_chunks > 0 AND n > 1").drop("n"), _BUCKET_KEYS
            ),
            "chunks",
        )
        completed.append(matched.filter(~needs_split))
        pending = matched.filter(needs_split)
    entries = union_by_name(*completed)
    chunks = entries.filter("shift = 0").selectExpr(
        *_BUCKET_KEYS, "row AS a", "rest AS a_rest"
    )
    qgrams = entries.selectExpr(*_BUCKET_KEYS, "shift", "row AS b", "rest AS b_rest")
    return (
        chunks.join(qgrams.hint("merge"), _BUCKET_KEYS)
        .filter("shift = 1 OR a_rest < b_rest")
        .drop("shift", *_BUCKET_KEYS)
    )


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Check for edit distance 1. Assumes ``b`` differs from ``a`` and is the same length or one code point longer."""

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        return F.when(
            F.left(a, prefix_len + step) == F.left(b, prefix_len + step),
            prefix_len + step,
        ).otherwise(prefix_len)

    def suffix_matches(prefix_len: Column) -> Column:
        return a.endswith(F.substr(b, prefix_len + 2))

    steps = nested_literal([1 << bit for bit in reversed(range(31))], "array<int>")
    prefix_suffix_check = F.aggregate(steps, F.lit(0), extend_prefix, suffix_matches)
    return F.when(
        F.length(a) <= _MAX_LEVENSHTEIN_LENGTH, F.levenshtein(a, b, 1) == 1
    ).otherwise(prefix_suffix_check)


def _split_entries(entries: DataFrame) -> DataFrame:
    """Emit two rows per entry: one treating the first chunk of ``rest`` as unedited, and one the second."""
    rest = F.col("rest")
    size = F.length("rest") - F.col("shift")

    def slice_remainder(start: Column, end: Column) -> Column:
        return F.struct(
            F.concat("before", F.left(rest, start)).alias("before"),
            F.substr(rest, start + 1, end - start).alias("rest"),
            F.concat(F.substr(rest, end + 1), "after").alias("after"),
        )

    midpoint = F.shiftright(size, 1)
    splits = F.array(
        slice_remainder(midpoint, F.length(rest)),
        slice_remainder(F.lit(0), midpoint + F.col("shift")),
    )
    halves = entries.select("row", "shift", F.inline(splits)).withColumn("size", size)
    return halves.withColumn("hash", F.xxhash64(*_BUCKET_KEYS[1:]))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find each word's root by pointer jumping. Counts increase along a chain, so chains are short and acyclic."""
    pointers = materialize(
        forms.withColumn("root", F.coalesce("form", "word")), "forms"
    )
    while True:
        next_hops = pointers.filter("root != word").selectExpr(
            "word AS root", "root AS further"
        )
        joined = materialize(pointers.join(next_hops, "root", "left"), "forms")
        pointers = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )
        if joined.dropna(subset="further").isEmpty():
            return pointers
