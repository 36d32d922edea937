"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, get, rint, transform

ColumnOrName = Column | str

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _]*")


def sql_literal(value: str | int | float | None) -> str:
    """Format a value as a Spark SQL literal.

    Sending a long list to the JVM as one SQL string is much faster than one ``lit`` call per value.
    Strings with special characters are hex-encoded to prevent SQL injection.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def sql_list(values: Iterable[str | int | float | None]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(sql_literal, values))


def string_array(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal that keeps its type when empty."""
    return expr(f"CAST(array({sql_list(values)}) AS array<string>)")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inside a lambda, Spark would recompute it per element."""
    return get(transform(array(value), body), 0)


def rounding_key(value: Column, decimals: int) -> Column:
    """Return a sort key that orders like ``value`` rounded to ``decimals`` places.

    Ranking by this key prevents floating-point summation order from breaking ties.
    """
    return rint(value * 10.0**decimals)
