"""Merge source file headers into table schemas and map columns between them."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_position, col, expr, get

from loanlake.clock import Period
from loanlake.functions.expressions import typed_literal
from loanlake.operators.columns import computed_once

# The number of tables depends on the data, so layouts are fetched and processed in batches.
_TABLES_PER_PAGE = 500


@dataclass(frozen=True)
class TableLayout:
    """Merged columns, date range, file ID range and counts for a set of one table's ledger entries.

    ``keys`` holds the lowercased ``columns``, used to match column names across files.
    """

    source: str
    name: str
    columns: list[str]
    keys: list[str]
    days: Period
    file_ids: tuple[int, int]
    file_count: int
    row_count: int

    def covers_day(self) -> Column:
        return col("ingestion_date").between(*map(str, self.days))

    def covers_row(self) -> Column:
        """Return a Parquet pushdown predicate matching a superset of these entries' stored rows."""
        return self.covers_day() & col("_file_id").between(*self.file_ids)


def stored_names(reserved: Iterable[str]) -> Column:
    """Make ``column_names`` unique for a case-insensitive Parquet schema.

    Empty, ``reserved`` and duplicate names get a ``__<index>`` suffix. Names that already end in
    such a suffix also get one, to prevent collisions.
    """
    reserved_sql = ", ".join(f"'{name.lower()}'" for name in ("", *reserved))
    return expr(f"""transform(
            array(transform(column_names, name -> lower(coalesce(name, '')))),
            keys -> transform(column_names, (name, i) -> if(
                keys[i] IN ({reserved_sql})
                    OR array_position(keys, keys[i]) <= i
                    OR contains(name, '__') AND name RLIKE '__[0-9]+$',
                coalesce(name, '') || '__' || i,
                name)))[0]""")


def iter_layout_batches(entries: DataFrame) -> Iterator[list[TableLayout]]:
    """Yield the target table layouts for ``entries`` in batches of bounded size."""
    stats_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for agg_func, names in (
            ("min", ("first_day", "first_id")),
            ("max", ("last_day", "last_id")),
            ("sum", ("file_count", "row_count")),
        )
        for name in names
    ]
    layout_rows = (
        entries.selectExpr(
            "*", "posexplode_outer(stored_names) AS (place, stored_name)"
        )
        .selectExpr(
            *(
                "source_name",
                "table_name",
                "place",
                "stored_name",
                "lower(stored_name) AS key",
            ),
            *("ingestion_date AS first_day", "ingestion_date AS last_day"),
            *("file_id AS first_id", "file_id AS last_id"),
            "if(place > 0, 0, 1) AS file_count",
            "if(place > 0, 0, row_count) AS row_count",
        )
        .groupBy("source_name", "table_name", "key")
        .agg(
            expr("struct(avg(place), min(stored_name) AS name, key) AS column"),
            *stats_exprs,
        )
        .groupBy("source_name", "table_name")
        .agg(
            expr("sort_array(collect_list(nvl2(key, column, NULL))) AS columns"),
            *stats_exprs,
        )
        .toLocalIterator()
    )
    while batch := list(islice(layout_rows, _TABLES_PER_PAGE)):
        yield [_to_layout(row) for row in batch]


def _to_layout(row: Row) -> TableLayout:
    return TableLayout(
        row.source_name,
        row.table_name,
        columns=[column.name for column in row.columns],
        keys=[column.key for column in row.columns],
        days=Period(row.first_day, row.last_day),
        file_ids=(row.first_id, row.last_id),
        file_count=row.file_count,
        row_count=row.row_count,
    )


def compute_lookup_size(layouts: Iterable[TableLayout]) -> int:
    """Estimate the element count of the :func:`with_layout` lookup as files times columns."""
    return sum(layout.file_count * (1 + len(layout.columns)) for layout in layouts)


def with_layout(entries: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Filter ``entries`` to the tables in ``layouts`` and add ``table_no`` and column mappings.

    ``file_places`` maps each table column to its index in the file, or -1 if absent.
    ``table_places`` is the inverse mapping. Names are resolved once per file rather than per record.
    """
    table_ids = typed_literal(
        [[layout.source, layout.name] for layout in layouts], "array<array<string>>"
    )
    column_keys = typed_literal(
        [layout.keys for layout in layouts], "array<array<string>>"
    )
    table_no = (
        array_position(table_ids, array("source_name", "table_name")).cast("int") - 1
    )
    # This predicate is pushed down to the Parquet reader so it can skip other tables' content.
    table_filter = col("table_name").isin(sorted({layout.name for layout in layouts}))
    return computed_once(
        entries.filter(table_filter & (table_no >= 0)),
        table_no=table_no,
        table_keys=get(column_keys, table_no),
        file_keys=expr("transform(stored_names, name -> lower(name))"),
    ).selectExpr(
        "* EXCEPT (table_keys, file_keys)",
        "transform(table_keys, key -> int(array_position(file_keys, key)) - 1) AS file_places",
        "transform(file_keys, key -> int(array_position(table_keys, key)) - 1) AS table_places",
    )
