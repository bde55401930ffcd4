"""The feed definition and the ingestion steps shared by all feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loanlake.operators.gates import filter_accepted_rows, flag_rejected_rows
from loanlake.plans.run import Run
from loanlake.sinks.bronze import SKIPPED_LINES, Bronze, BronzeSpec, Delivery
from loanlake.sinks.ledger import ENTRY_KEY
from loanlake.sources.csv_files import explode_csv_records
from loanlake.sources.headers import map_cells
from loanlake.sources.workbooks import extract_sheet_records
from loanlake.workspace import materialize

# Parallel array columns that jobs use to return records whose schema varies by file.
CELL_COLUMNS = ("column_names", "cell_values")


@dataclass(frozen=True, kw_only=True)
class Feed(BronzeSpec):
    """A feed's SQL file filter (``claims``), reader (``read``) and bronze storage settings.

    If the path is not enough to match a file, ``describe`` first adds the columns ``claims`` needs.
    """

    claims: str
    describe: Callable[[DataFrame], DataFrame] | None = None
    read: Callable[[DataFrame, Run], Delivery]
    after_load: Callable[[Bronze, Run], None] | None = None

    def claimed(self, files: DataFrame) -> DataFrame:
        return (self.describe(files) if self.describe else files).filter(self.claims)

    def store(self, run: Run) -> Bronze:
        return Bronze(run.spark, run.output, self)

    def load(self, run: Run, files: DataFrame | None = None) -> Bronze:
        """Load this feed's unprocessed files from ``files`` (default: all stored files)."""
        files = run.table("stored_files") if files is None else files
        return self.load_new(run, self.store(run).unseen(self.claimed(files)))

    def load_new(self, run: Run, files: DataFrame) -> Bronze:
        """Load ``files``, which must come from :meth:`claimed` and be pending for this feed."""
        bronze = self.store(run)
        bronze.load(self.read(files, run), run.time)
        if self.after_load:
            self.after_load(bronze, run)
        return bronze

    def open(self, run: Run) -> Bronze:
        """Return the feed's bronze store, initializing an empty one if it does not exist."""
        bronze = self.store(run)
        return (
            bronze
            if bronze.exists()
            else self.load(run, run.table("stored_files").limit(0))
        )


def with_target_table(
    tables: DataFrame, source_name: str | Column, table_name: str | Column
) -> DataFrame:
    """Add the source and bronze table names to each row, from literals or column expressions."""
    return tables.withColumns(
        {"source_name": lit(source_name), "table_name": lit(table_name)}
    )


def build_csv_delivery(
    tables: DataFrame, transform_cell: Callable[[Column], Column] | None = None
) -> Delivery:
    """Build a delivery from CSV tables, rejecting malformed or empty ones."""

    def extract_records(selected_tables: DataFrame) -> DataFrame:
        records = explode_csv_records(selected_tables)
        return records if transform_cell is None else map_cells(records, transform_cell)

    if "part" not in tables.columns:
        tables = tables.withColumn("part", lit(""))
    tables = flag_rejected_rows(
        tables.selectExpr("*", "header.name AS column_names"),
        broken="is_broken",
        no_columns="size(header) = 0",
        empty="row_count = 0",
    )
    return Delivery(tables, extract_records, content=("lines", SKIPPED_LINES))


def require_header(tables: DataFrame) -> DataFrame:
    """Reject the sheet tables whose sheet or header row was not found."""
    return flag_rejected_rows(
        tables, missing_sheet="sheet_no IS NULL", missing_header="header IS NULL"
    )


def build_workbook_delivery(
    tables: DataFrame,
    sheet_rows: DataFrame,
    transform_records: Callable[[DataFrame], DataFrame] | None = None,
    *,
    keeps_cells: bool = True,
    flaw: Column | None = None,
) -> Delivery:
    """Build a delivery from sheet tables, rejecting those with no header or no records.

    ``transform_records`` filters records and derives typed columns. Set ``keeps_cells=False`` to
    store only those columns. If ``flaw`` is non-null for any record, the whole table is rejected
    with that value as the reason.
    """

    def extract_records(selected_tables: DataFrame) -> DataFrame:
        records = extract_sheet_records(selected_tables, sheet_rows)
        return records if transform_records is None else transform_records(records)

    tables = require_header(tables).drop("header_cells")
    if transform_records is not None or "row_count" not in tables.columns:
        tables = materialize(tables.drop("row_count"))
        table_stats = (
            extract_records(filter_accepted_rows(tables))
            .groupBy(ENTRY_KEY)
            .agg(
                count("*").alias("row_count"),
                F.max(lit(flaw).cast("string")).alias("flaw"),
            )
        )
        tables = tables.join(table_stats, ENTRY_KEY, "left").selectExpr(
            "* EXCEPT (reason, flaw)", "coalesce(reason, flaw) AS reason"
        )
    tables_with_counts = tables.selectExpr(
        "* EXCEPT (row_count)",
        "coalesce(row_count, 0) AS row_count",
        f"{'header.name' if keeps_cells else 'CAST(array() AS array<string>)'} AS column_names",
    )
    return Delivery(
        flag_rejected_rows(tables_with_counts, empty="row_count = 0"), extract_records
    )
