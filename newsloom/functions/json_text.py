"""Column expressions for parsing and serializing JSON."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, let
from newsloom.functions.times import ISO_FORMAT

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def _parse_strict(
    text: ColumnOrName, fields: str, callback: Callable[[Column, Column], Column]
) -> Column:
    """Return ``callback(record, is_corrupt)``, where ``record`` is null unless ``text`` is exactly one JSON value.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing content. To detect both,
    the text is parsed as the middle element of an array, between two sentinels containing its hash. Trailing content
    adds an element, breaks the array or displaces a sentinel. Input cannot forge a sentinel, as it would have to
    contain its own hash.
    """

    def parse(sentinel: Column) -> Column:
        envelope = F.format_string(
            '{"items":[{"_seal":"%1$s"},%2$s,{"_seal":"%1$s"}]}', sentinel, text
        )
        schema = ", ".join(filter(None, ["_seal: string", fields]))

        def unwrap(parsed: Column) -> Column:
            sentinels = parsed["items"]["_seal"]
            is_intact = (
                (F.size(sentinels) == 3)
                & (F.get(sentinels, 0) == sentinel)
                & (F.get(sentinels, 2) == sentinel)
            )
            return callback(
                F.when(is_intact, F.get(parsed["items"], 1)),
                parsed["faulty"].isNotNull(),
            )

        return let(
            F.from_json(
                envelope,
                f"items array<struct<{schema}>>, faulty string",
                _STRICT_JSON_OPTIONS,
            ),
            unwrap,
        )

    return let(F.md5(text), parse)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Never returns null."""
    return _parse_strict(
        text, "", lambda record, is_corrupt: record.isNotNull() & ~is_corrupt
    )


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``. Return null unless it is exactly one well-formed JSON object."""

    def null_if_malformed(record: Column, is_corrupt: Column) -> Column:
        # Spark keeps parsing after an error in a declared field. Reparse to tell type mismatches from syntax errors.
        return F.when(
            record.isNotNull() & (~is_corrupt | is_json_object(text)),
            record.dropFields("_seal"),
        )

    return _parse_strict(text, fields, null_if_malformed)


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a JSON object, preserving null fields and microsecond timestamp precision."""
    return F.to_json(
        F.struct(*columns),
        {"ignoreNullFields": "false", "timestampNTZFormat": ISO_FORMAT},
    )
