"""Per-file headers stored as column values.

Files in the same feed can have different columns, so a header cannot be a DataFrame schema. Readers
return one row per table with a ``header`` array of ``(name, position, is_repeat)``. Dropping,
selecting and renaming columns updates that array once per file; records are then projected to match.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    expr,
    get,
    struct,
    transform,
)

from loanlake.functions import names
from loanlake.functions.expressions import typed_literal


def parse_header(cells_sql: str) -> Column:
    """Build a header from ``cells_sql``, a SQL expression for the array of header cells.

    A blank cell at position N is named ``Unnamed: N``; the k-th duplicate name gets suffix ``.k``.
    """
    return expr(f"""transform(
            array(transform({cells_sql}, (cell, i) -> if(cell <> '', cell, 'Unnamed: ' || i))),
            titles -> transform(titles, (title, i) -> if(
                array_position(titles, title) > i,
                struct(title AS name, i AS position, false AS is_repeat),
                struct(
                    title || '.' || size(filter(slice(titles, 1, i), t -> t = title)) AS name,
                    i AS position,
                    true AS is_repeat))))[0]""")


def keep_columns(tables: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Keep the header entries that satisfy ``predicate``."""
    return tables.withColumn("header", F.filter("header", predicate))


def rename_columns(tables: DataFrame, rule: names.NameRule) -> DataFrame:
    renamed = transform(
        "header", lambda entry: entry.withField("name", rule(entry["name"]))
    )
    return tables.withColumn("header", renamed)


def clean_columns(
    tables: DataFrame, rule: names.NameRule = names.safe_name
) -> DataFrame:
    """Drop annotation columns and rename the rest using ``rule``."""
    return rename_columns(
        keep_columns(tables, lambda entry: names.is_kept(entry["name"])), rule
    )


def find_column_position(name: str | Column) -> Column:
    """Return the position in the file of the first column called ``name``, or null if absent."""
    return get("header.position", array_position("header.name", name).cast("int") - 1)


def find_missing_columns(required: Sequence[str]) -> Column:
    """Return the ``required`` column names that are missing from a table's header."""
    return array_except(typed_literal(list(required), "array<string>"), "header.name")


def align_columns(tables: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project every table to exactly ``columns``; those missing from a file are read as null."""
    header = transform(
        typed_literal(list(columns), "array<string>"),
        lambda name: struct(
            name.alias("name"), find_column_position(name).alias("position")
        ),
    )
    return tables.withColumn("header", header)


def expand_cells_to_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand the leading elements of ``cell_values`` into top-level columns."""
    cell_exprs = (
        f"get(cell_values, {index}) AS {name}" for index, name in enumerate(columns)
    )
    return records.selectExpr("*", *cell_exprs).drop("cell_values")


def map_cells(records: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    return records.withColumn("cell_values", transform("cell_values", func))
