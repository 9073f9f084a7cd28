"""Helpers for composing column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that any dots or backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string that is constant-folded at planning time.

    ``lit`` would send each element to the JVM separately.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
