"""General helpers for composing expressions."""

import json
import re
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as an identifier, allowing it to contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by a data-derived name, avoiding Spark SQL's ``${...}`` substitution."""
    return col(quoted(name))


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), body)[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def case_when(cases: Iterable[tuple[Column, Any]], data_type: str = "string") -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, defaulting to null."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(None).cast(data_type) if expr is None else expr
