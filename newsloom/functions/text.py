"""String helpers that follow Python's definition of whitespace."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, column

# All characters that str.strip() removes. Spark's trim() only removes spaces.
SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.regexp_extract(text, rf"(?s)\A{SPACE}*+(.*[^{SPACE}])", 1)


def strip_or_default(text: ColumnOrName, default: str) -> Column:
    """Return the stripped ``text``, or ``default`` if it is null or blank."""
    return F.coalesce(F.nullif(strip(text), F.lit("")), F.lit(default))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, empty or only whitespace. Never returns null."""
    return F.coalesce(text, F.lit("")).rlike(rf"\A{SPACE}*+\z")


def null_if_in(text: ColumnOrName, tokens: Sequence[str]) -> Column:
    """Replace ``text`` with null if it exactly matches one of ``tokens``."""
    return F.when(~column(text).isin(*tokens), column(text))


def is_valid_regex(pattern: ColumnOrName) -> Column:
    """Check whether ``pattern`` is valid in Java's regex syntax, which Spark uses."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    ).isNotNull()


def contains_pattern(text: ColumnOrName, pattern: str, regex: bool = True) -> Column:
    """Check whether ``text`` contains ``pattern`` (a Java regex, or a literal if ``regex`` is false), ignoring case."""
    if not regex:
        pattern = "\\Q" + pattern.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return column(text).rlike(f"(?iu){pattern}")


def article_text(
    title: ColumnOrName = "title",
    description: ColumnOrName = "description",
    title_repeat: int = 1,
) -> Column:
    """Concatenate the title and description with a space, treating nulls as empty.

    ``title_repeat=2`` gives the title more weight; the repeats have no separator between them.
    """
    return F.concat_ws("", *[title] * title_repeat, F.lit(" "), description)
