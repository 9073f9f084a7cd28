"""Per-row unigram and bigram extraction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, let

# Two or more letters, numbers or underscores of any script. Java's \w covers ASCII only.
_WORD = r"[\p{L}\p{N}_]{2,}"


def words(text: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Tokenize ``text`` into lowercase words, in order, excluding ``stop_words``. Null yields an empty array."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    return (
        F.filter(tokens, lambda word: ~word.isin(*stop_words)) if stop_words else tokens
    )


def ngram_terms(text: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Return the unigrams and bigrams of ``text``, including duplicates. Stop words are removed first."""

    def append_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.concat(
            tokens,
            F.transform(
                next_tokens, lambda word, i: F.concat(tokens[i], F.lit(" "), word)
            ),
        )

    return let(words(text, stop_words), append_bigrams)


def term_frequencies(text: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Return the distinct terms of ``text`` as sorted ``(term, tf)`` structs, where ``tf`` is the occurrence count.

    Run-length encoding the sorted terms costs O(n log n) per text and avoids shuffling every occurrence.
    """

    def count_runs(terms: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(terms))
        run_boundaries = F.filter(
            indices, lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1))
        )
        return let(
            run_boundaries,
            lambda boundaries: F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda end, i: F.struct(
                    terms[end - 1].alias("term"), (end - boundaries[i]).alias("tf")
                ),
            ),
        )

    return let(F.sort_array(ngram_terms(text, stop_words)), count_runs)
