"""Row-level transformations that conform feeds to a common schema. Each skips columns missing from its input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import is_blank, null_if_in, strip, strip_or_default
from newsloom.functions.times import to_utc_naive, instant_to_utc_naive
from newsloom.operators.shaping import with_columns_no_pushdown
from newsloom.schema import CANONICAL_COLUMNS, TIME_COLUMNS, UNKNOWN

# Placeholders that exporters write for missing values, and the columns they appear in.
SENTINELS = ("", "nan", "None")
SENTINEL_COLUMNS = ("source_name", "author", "title", "description", "category")

# Defaults displayed in place of missing values.
DISPLAY_DEFAULTS = {
    "source_name": UNKNOWN,
    "description": "No description",
    "country": UNKNOWN,
    "category": UNKNOWN,
    "domain": UNKNOWN,
    "language": "unknown",
    "social_image": "N/A",
    "source_system": UNKNOWN,
}
COUNTRY_ALIASES = {"us": "United States", "usa": "United States"}


@dataclass(frozen=True)
class ServingProfile:
    """Fill rules for serving. ``defaults`` replace nulls, and also blank strings in the ``stripped`` columns."""

    defaults: Mapping[str, str]
    stripped: Sequence[str] = ()
    absent: str | None = None
    """Fill value for columns missing from the input. Falls back to each column's default."""


FULL_PROFILE = ServingProfile(
    {**DISPLAY_DEFAULTS, "title": "", "url": ""}, (*DISPLAY_DEFAULTS, "title", "url")
)
FOCUS_PROFILE = ServingProfile(
    DISPLAY_DEFAULTS, ("country", "category", "source_system")
)
MODEL_PROFILE = ServingProfile(
    {"title": "", "description": "", "country": UNKNOWN, "source_system": UNKNOWN},
    absent=UNKNOWN,
)


def existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` present in ``df``."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def conform_schema(
    df: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS
) -> DataFrame:
    """Select exactly ``columns``, adding missing ones as null strings and dropping all others."""
    available = set(df.columns)
    return df.select(
        [
            name if name in available else F.lit(None).cast("string").alias(name)
            for name in columns
        ]
    )


def nullify_sentinels(
    df: DataFrame,
    columns: Sequence[str] = SENTINEL_COLUMNS,
    sentinels: Sequence[str] = SENTINELS,
) -> DataFrame:
    """Replace exact matches of ``sentinels`` with null, without stripping whitespace."""
    return df.withColumns(
        {
            name: null_if_in(f"`{name}`", sentinels)
            for name in existing_columns(df, columns)
        }
    )


def require_nonblank(
    df: DataFrame, columns: Sequence[str] = ("title", "url")
) -> DataFrame:
    """Strip ``columns`` and drop rows where any of them is blank."""
    for name in existing_columns(df, columns):
        df = df.filter(~is_blank(name)).withColumn(name, strip(name))
    return df


def drop_missing(df: DataFrame, columns: Sequence[str] = ("title", "url")) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=existing_columns(df, columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls with each column's default."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(defaults[name]))
            for name in existing_columns(df, list(defaults))
        }
    )


def utc_time(df: DataFrame, column: str = "published_at") -> Column:
    """Convert a string or timestamp ``column`` to a UTC timestamp. Invalid strings or a missing column give null."""
    dtype = dict(df.dtypes).get(column)
    if dtype == "string":
        return to_utc_naive(column)
    if dtype == "timestamp":
        return instant_to_utc_naive(column)
    return (F.col(column) if dtype else F.lit(None)).cast("timestamp_ntz")


def with_utc_times(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Convert ``columns`` to UTC timestamps. Invalid values become null and their rows are kept."""
    return df.withColumns(
        {name: utc_time(df, name) for name in existing_columns(df, columns)}
    )


def drop_invalid_dates(df: DataFrame, column: str = "published_at") -> DataFrame:
    """Convert ``column`` to a UTC timestamp and drop rows where it is null or invalid."""
    if column not in df.columns:
        return df
    is_string = dict(df.dtypes)[column] == "string"
    parsed = (
        with_columns_no_pushdown(df, **{column: utc_time(df, column)})
        if is_string
        else with_utc_times(df, [column])
    )
    return parsed.filter(F.col(column).isNotNull()).select(
        [f"`{name}`" for name in df.columns]
    )


def normalize_for_serving(
    df: DataFrame, profile: ServingProfile = FULL_PROFILE
) -> DataFrame:
    """Fill missing values in every ``profile`` column and convert ``published_at`` to UTC. No rows are dropped."""
    available = set(df.columns)

    def fill_column(name: str, default: str) -> Column:
        if name not in available:
            return F.lit(profile.absent or default)
        return (
            strip_or_default(name, default)
            if name in profile.stripped
            else F.coalesce(name, F.lit(default))
        )

    columns = {
        name: fill_column(name, default) for name, default in profile.defaults.items()
    }
    return df.withColumns({**columns, "published_at": utc_time(df)})


def resolve_country(
    df: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Set ``country`` to the country name to display.

    If ``topic_country`` exists, it is used for all rows with no fallback. ``aliases`` apply only to ``country``, the
    only column that contains country codes.
    """
    if "topic_country" in df.columns:
        return df.withColumn("country", strip_or_default("topic_country", UNKNOWN))
    if "country" not in df.columns:
        return df.withColumn("country", F.lit(UNKNOWN))
    country = strip_or_default("country", UNKNOWN)
    alias_map = F.create_map(
        *[F.lit(text) for pair in aliases.items() for text in pair]
    ).cast("map<string, string>")
    return df.withColumn("country", F.coalesce(alias_map[country], country))


def prepare_for_dashboard(
    df: DataFrame, profile: ServingProfile = FULL_PROFILE
) -> DataFrame:
    """Normalize articles and resolve their country for display in dashboards."""
    non_country_defaults = {
        name: default for name, default in profile.defaults.items() if name != "country"
    }
    return resolve_country(
        normalize_for_serving(df, replace(profile, defaults=non_country_defaults))
    )
