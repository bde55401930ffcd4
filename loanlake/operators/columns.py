"""Generic DataFrame column operations."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    raise_error,
    struct,
    transform,
)
from pyspark.sql.types import StringType, StructType

from loanlake.functions.expressions import typed_literal, named, quoted
from loanlake.functions.formats import format_as_string
from loanlake.functions.names import NameRule


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by a report's schema."""


def computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating expensive expressions only once.

    The optimizer inlines a projected expression into every filter and lambda that references it.
    Wrapping the expressions in a single-row generator acts as an optimization barrier.
    """
    computed_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    replaced_cols = [name for name in columns if name in rows.columns]
    passthrough_cols = (
        F.expr(f"* EXCEPT ({', '.join(replaced_cols)})") if replaced_cols else "*"
    )
    return rows.select(passthrough_cols, inline(array(computed_struct)))


def require_columns(rows: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Select ``required_cols`` in order, or raise an error listing all missing columns."""
    missing_cols = [name for name in required_cols if name not in rows.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"missing required columns: {', '.join(missing_cols)}"
        )
    return rows.select(*map(named, required_cols))


def require_non_null(rows: DataFrame, ddl_schema: str) -> DataFrame:
    """Select and cast the columns in ``ddl_schema``. Any null raises an error when evaluated."""
    schema = StructType.fromDDL(ddl_schema)
    non_null_cols = {
        field.name: coalesce(
            named(field.name).cast(field.dataType),
            raise_error(f"required column {field.name} is null"),
        )
        for field in schema
    }
    return require_columns(rows, schema.names).withColumns(non_null_cols)


def rename_by_rule(rows: DataFrame, rule: NameRule) -> DataFrame:
    """Rename every column using a rule from :mod:`loanlake.functions.names`."""
    new_names = transform(
        typed_literal(rows.columns, "array<string>"), lambda name: rule(name)
    )
    return rows.toDF(*rows.sparkSession.range(1).select(new_names).first()[0])


def flatten(rows: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named by field path. Arrays are not exploded."""

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, path)
            else:
                yield col(".".join(map(quoted, path))).alias(separator.join(path))

    return rows.select(*iter_leaf_columns(rows.schema, ()))


def cast_columns_to_string(
    rows: DataFrame, fill_value: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast all columns except ``keep`` to string, replacing nulls with ``fill_value`` if given."""
    target_fields = [field for field in rows.schema if field.name not in keep]
    string_df = rows.withColumns(
        {
            field.name: format_as_string(quoted(field.name), field.dataType)
            for field in target_fields
            if not isinstance(field.dataType, StringType)
        }
    )
    if fill_value is None:
        return string_df
    return string_df.fillna(fill_value, [quoted(field.name) for field in target_fields])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl_schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a report's sheet names."""
    schema = StructType.fromDDL(ddl_schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    records_array = typed_literal(records, f"array<{schema.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(records_array))
