"""Expressions for missing values, codes and ratios."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def nan_to_null(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null so that aggregates skip it."""
    return expr(f"nanvl(CAST(`{name}` AS DOUBLE), NULL)")


def has_keys() -> Column:
    """Return a predicate that is true when both `machineid` and `datetime` are non-null."""
    return expr("machineid IS NOT NULL AND datetime IS NOT NULL")


def first_present(name: str, order: str) -> Column:
    """Return an aggregate expression for a column's first non-null value, ordered by `order`."""
    return expr(f"min_by(`{name}`, IF(`{name}` IS NULL, NULL, `{order}`))")


def last_present(name: str, order: str) -> Column:
    """Return an aggregate expression for a column's last non-null value, ordered by `order`."""
    return expr(f"max_by(`{name}`, IF(`{name}` IS NULL, NULL, `{order}`))")


def code_count_aggs(name: str, codes: Sequence[str], suffix: str = "") -> list[Column]:
    """Return aggregate expressions that count exact matches of each code, aliased as `<code><suffix>`."""
    return [
        expr(f"count_if(`{name}` = {to_sql_literals([code])}) AS `{code}{suffix}`")
        for code in codes
    ]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either value is null."""
    return expr(f"coalesce(try_divide(`{numerator}`, `{denominator}`), 0D)")


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode a row or group into several rows, each defined by a mapping of column name to SQL expression."""
    structs = [
        ", ".join(f"{sql} AS `{name}`" for name, sql in row.items()) for row in rows
    ]
    return expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )
