"""DuckDB reference queries for each job, written against views named after the input tables.

Each ``<job>.sql`` may use the CTEs in ``views/`` and the three macros below, which each take a column name.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
SQL_MACROS = {
    "utc": lambda name: rf"""CASE
        WHEN starts_with(strip({name}), '0000') THEN NULL
        WHEN regexp_full_match(strip({name}), '\d{{8}}T\d{{6}}Z') THEN try_strptime(strip({name}), '%Y%m%dT%H%M%SZ')
        WHEN regexp_full_match(strip({name}), '{_DATE_PATTERN}({_TIME_PATTERN}Z?)?')
            THEN try_cast(rtrim(strip({name}), 'Z') AS timestamp)
        WHEN regexp_full_match(strip({name}), '{_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(try_cast(strip({name}) AS timestamptz)))
    END""",
    "strip": lambda name: f"regexp_replace({name}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    # Unicode's default case mapping keeps the dot of U+0130, but DuckDB's lower() drops it.
    "lowered": lambda name: f"lower(replace({name}, chr(304), 'i' || chr(775)))",
}


def _resolve_view_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Recursively add the views referenced by ``sql`` to ``resolved``, dependencies first."""
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        file = SQL_DIR / "views" / f"{name}.sql"
        if name not in resolved and file.exists():
            view = file.read_text(encoding="utf-8")
            _resolve_view_dependencies(view, resolved)[name] = view
    return resolved


def expand_sql(sql: str) -> str:
    """Inline referenced views as CTEs and expand macros to produce a self-contained statement."""
    ctes = ",\n".join(
        f"{name} AS (\n{view})"
        for name, view in _resolve_view_dependencies(sql, {}).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    for macro_name, expand_macro in SQL_MACROS.items():
        statement = re.sub(
            rf"\b{macro_name}\(([\w.]+)\)",
            lambda match: expand_macro(match[1]),
            statement,
        )
    return statement


def load_statements(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load and expand the statements in ``sql_dir``, keyed by job name."""
    return {
        file.stem: expand_sql(file.read_text(encoding="utf-8"))
        for file in sorted(sql_dir.glob("*.sql"))
    }
