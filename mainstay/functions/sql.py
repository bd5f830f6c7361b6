"""Helpers for building Spark SQL literals and expressions from Python values."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

# Escape quotes, backslashes, ${variable} substitution characters and anything outside printable ASCII.
_NEEDS_ESCAPE = re.compile(r"['\\${}]|[^ -~]")


def literal(value: object) -> str:
    """Render a value as a typed SQL literal. Floats become DOUBLE (never DECIMAL) and datetimes become TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\U{ord(match.group()):08X}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literal_list(values: Iterable[object]) -> str:
    """Render values as comma-separated literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree, to limit expression depth for models with many terms."""
    middle = len(terms) // 2
    return (
        f"({total(terms[:middle])} + {total(terms[middle:])})" if middle else terms[0]
    )


def case_when(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the key of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(key)}" for key, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def translate(
    expression: str, mapping: Mapping[object, object], otherwise: object = None
) -> str:
    """Build a CASE expression that looks up the value of `expression` in a small mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(otherwise)} END"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build an `inline` expression that explodes each input row into one row per {column name: expression} record."""
    structs = (
        ", ".join(f"{value} AS {name}" for name, value in record.items())
        for record in records
    )
    return f"inline({array(f'struct({fields})' for fields in structs)})"
