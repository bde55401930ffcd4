"""Path resolution, reads, appends and deletes for a feed's bronze Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when
from pyspark.sql.types import StringType, StructField, StructType

from loanlake import storage
from loanlake.operators.columns import create_literal_df, union_by_name
from loanlake.operators.joins import null_safe_semi_join, null_safe_anti_join
from loanlake.sinks.layouts import TableLayout
from loanlake.sinks.small_partitions import append_small_partitions
from loanlake.sinks.tables import FILE_SLOT, StoredTable
from loanlake.workspace import ScratchFolder, materialize

# Tables consumed as delivered, stored directly under their source directory. All other tables
# await processing in the staging directory.
DIRECT_TABLES = (
    "Foreclosure",
    "Bankruptcy",
    "LossMitigation",
    "Draws",
    "Master Report",
    "Master Extension Tracker",
)
STAGING_FOLDER = "to-process-v2"

# Lineage columns linking a stored row to its ledger entry and source record.
_ORIGIN_KEY = ["_file_id", "_part"]
_LINEAGE_COLUMNS = {"_file_id": "bigint", "_part": "string", "_record_no": "int"}

# Identifies the target table when one job writes multiple tables.
_TABLE_NO_COLUMN = "_table_no"

ColumnTypes = Mapping[str, str]


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """Columns added to a feed's tables alongside the string columns from its source files.

    ``columns`` defines typed columns, such as ingestion metadata, and ``columns_of_table``
    overrides them per table. ``split_by`` is a string partition column above ``ingestion_date``.
    """

    columns: ColumnTypes = field(default_factory=dict)
    columns_of_table: Mapping[str, ColumnTypes] = field(default_factory=dict)
    split_by: str | None = None

    def added_columns(self, table_name: str) -> ColumnTypes:
        return {
            **self.columns_of_table.get(table_name, self.columns),
            **_LINEAGE_COLUMNS,
            **({self.split_by: "string"} if self.split_by else {}),
            "ingestion_date": "date",
        }

    def reserved_names(self) -> list[str]:
        """Return the reserved names that source columns cannot be stored under."""
        table_names = ("", *self.columns_of_table)
        added_cols = (
            name
            for table_name in table_names
            for name in self.added_columns(table_name)
        )
        return sorted({_TABLE_NO_COLUMN, FILE_SLOT, *added_cols})


def build_table_path(source_col: str, table_col: str) -> Column:
    """Build a table's path relative to ``bronze/`` from the source and table name columns."""
    separator = when(col(table_col).isin(*DIRECT_TABLES), "/").otherwise(
        f"/{STAGING_FOLDER}/"
    )
    return concat(source_col, separator, table_col)


class BronzeTables:
    """Reads and writes a feed's tables, each identified by its layout.

    Tables with the same schema form a *group*, which is written in one job and read in one scan.
    """

    def __init__(self, spark: SparkSession, output: str, spec: TableSpec):
        self._spark = spark
        self._folder = f"{output}/bronze"
        self._spec = spec

    def groups(self, layouts: Iterable[TableLayout]) -> list[list[TableLayout]]:
        by_schema = {}
        for layout in layouts:
            by_schema.setdefault(
                (*layout.columns, *self._added(layout).items()), []
            ).append(layout)
        return list(by_schema.values())

    def append(
        self, records_df: DataFrame, group: Sequence[TableLayout], only_missing: bool
    ) -> None:
        """Append each record to the table at index ``table_no`` in ``group``.

        If ``only_missing`` is set, skip records that are already stored.
        """
        source_cols = group[0].columns
        added_cols = self._added(group[0])
        df = records_df.selectExpr(
            *(f"get(cell_values, file_places[{i}])" for i in range(len(source_cols))),
            *(
                f"CAST({name[1:] if name in _LINEAGE_COLUMNS else name} AS {data_type})"
                for name, data_type in added_cols.items()
            ),
            "table_no",
        ).toDF(*source_cols, *added_cols, _TABLE_NO_COLUMN)
        if partition_col := self._spec.split_by:
            df = df.withColumn(partition_col, storage.partition_value(partition_col))
        if only_missing:
            existing_key_dfs = (
                self._read_within(layout).select(*_LINEAGE_COLUMNS) for layout in group
            )
            df = null_safe_anti_join(
                df, union_by_name(existing_key_dfs), list(_LINEAGE_COLUMNS)
            )
        first_table = self._table(group[0])
        row_count = sum(layout.row_count for layout in group)
        if len(group) == 1:
            self._write(first_table, df.drop(_TABLE_NO_COLUMN), row_count)
            return
        # Spark controls partition directory names, so stage the files and then move them to each table.
        scratch_dir = ScratchFolder(self._spark, f"{self._folder}/_incoming")
        try:
            temp_table = replace(
                first_table,
                path=scratch_dir.path,
                partition_by=(_TABLE_NO_COLUMN, *first_table.partition_by),
            )
            self._write(temp_table, df, row_count)
            for table_no in temp_table.partition_values():
                target = self._table(group[int(table_no)]).settled()
                storage.move_files(
                    self._spark,
                    f"{scratch_dir.path}/{_TABLE_NO_COLUMN}={table_no}",
                    target.path,
                )
        finally:
            scratch_dir.discard()

    def leave_out(
        self,
        entries: DataFrame,
        stale_layout: TableLayout,
        retained_layout: TableLayout,
    ) -> None:
        """Delete the rows for ``entries``, rewriting only the affected partitions.

        ``stale_layout`` describes those entries, and ``retained_layout`` the remaining rows.
        """
        table = self._table(retained_layout).settled()
        df = self._read(retained_layout).filter(stale_layout.covers_day())
        stale_keys_df = _select_origin_keys(entries)
        matched_df = null_safe_semi_join(
            df.filter(stale_layout.covers_row()), stale_keys_df, _ORIGIN_KEY
        )
        partitions_df = materialize(matched_df.select(*table.partition_by).distinct())
        if not partitions_df.isEmpty():
            affected_df = null_safe_semi_join(df, partitions_df, table.partition_by)
            retained_df = null_safe_anti_join(affected_df, stale_keys_df, _ORIGIN_KEY)
            # Only date partitions are collected: with split_by, only a non-empty file can supersede another.
            empty_partitions = null_safe_anti_join(
                partitions_df, retained_df, table.partition_by
            ).collect()
            table.rewrite_partitions(retained_df)
            for partition in empty_partitions:
                table.empty_partition(partition, df.schema)

    def rows_of(self, entries: DataFrame, layout: TableLayout) -> DataFrame:
        """Read the rows for ``entries`` from one table, using the table's column names."""
        return null_safe_semi_join(
            self._read_within(layout), _select_origin_keys(entries), _ORIGIN_KEY
        )

    def all_rows(
        self, group: Sequence[TableLayout], column_types: ColumnTypes
    ) -> DataFrame:
        """Read a group of tables as lineage columns, typed columns and a ``cells`` array of raw values."""
        output_cols = {
            "file_id": "bigint",
            "part": "string",
            "record_no": "int",
            **column_types,
        }
        if not group:
            return create_literal_df(
                self._spark, [], f"{_to_ddl(output_cols)}, cells array<string>"
            )
        schema = _build_schema(group[0].columns, {**_LINEAGE_COLUMNS, **column_types})
        tables = [self._table(layout) for layout in group]
        if all(table.is_at_rest() for table in tables):
            reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
            df = reader.parquet(*(table.path for table in tables))
        else:
            df = union_by_name(table.read(schema) for table in tables)
        # Rename source columns by position so their names are never interpolated into SQL.
        cell_cols = [f"_cell_{i}" for i in range(len(group[0].columns))]
        cells_sql = f"CAST(array({', '.join(cell_cols)}) AS array<string>) AS cells"
        return df.toDF(*cell_cols, *output_cols).selectExpr(*output_cols, cells_sql)

    def _write(self, table: StoredTable, df: DataFrame, row_count: int) -> None:
        """Append rows, using the small-partition writer if ``split_by`` is set.

        Date partitions are few, but ``split_by`` tables gain partitions with every file.
        """
        if self._spec.split_by:
            append_small_partitions(table, df, "_record_no", row_count)
        else:
            table.append(df, row_count)

    def _table(self, layout: TableLayout) -> StoredTable:
        subdirs = () if layout.name in DIRECT_TABLES else (STAGING_FOLDER,)
        relative_path = "/".join(
            map(storage.path_segment, (layout.source, *subdirs, layout.name))
        )
        partition_by = tuple(filter(None, (self._spec.split_by, "ingestion_date")))
        return StoredTable(self._spark, f"{self._folder}/{relative_path}", partition_by)

    def _read(self, layout: TableLayout) -> DataFrame:
        return self._table(layout).read(
            _build_schema(layout.columns, self._added(layout))
        )

    def _read_within(self, layout: TableLayout) -> DataFrame:
        return self._read(layout).filter(layout.covers_row())

    def _added(self, layout: TableLayout) -> ColumnTypes:
        return self._spec.added_columns(layout.name)


def _build_schema(source_cols: Sequence[str], added_cols: ColumnTypes) -> StructType:
    string_fields = [StructField(name, StringType()) for name in source_cols]
    return StructType(string_fields + StructType.fromDDL(_to_ddl(added_cols)).fields)


def _select_origin_keys(entries: DataFrame) -> DataFrame:
    return entries.select("file_id", "part").toDF(*_ORIGIN_KEY)


def _to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
