"""Bronze layer: raw data stored as strings under the source files' column names.

Each feed uses the following paths under the output directory::

    bronze/<source>/to-process-v2/<table>/ingestion_date=<day>/   ingested rows
    quarantine/<feed>/                                            rejected data and the reasons
    ledger/<feed>/                                                processed files
    ledger/_unfinished/<feed>/                                    markers for in-progress loads

The ledger is written last, so a run interrupted before that point is retried in full. Every row
carries its file ID and record number, which lets the retry append only the missing rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from loanlake import storage
from loanlake.functions.dates import timestamp_ntz_literal
from loanlake.operators.columns import union_by_name
from loanlake.operators.gates import filter_accepted_rows, rejected
from loanlake.operators.joins import broadcast_if_small
from loanlake.parallel import run_concurrently
from loanlake.sinks.bronze_tables import BronzeTables, ColumnTypes, TableSpec
from loanlake.sinks.layouts import (
    TableLayout,
    iter_layout_batches,
    compute_lookup_size,
    stored_names,
    with_layout,
)
from loanlake.sinks.ledger import ENTRY_KEY, KEEP_ALL, Policy, filter_loaded
from loanlake.sinks.tables import StoredTable
from loanlake.sources.files import join_to_files
from loanlake.workspace import ScratchFolder, materialize, staged

# Optional content column of a delivery, holding lines skipped from an otherwise loaded table.
SKIPPED_LINES = "skipped_lines"

# Large files are staged in chunks so their records can be split into fields in parallel.
_MIN_PIECE_RECORDS, _MAX_PIECES = 10_000, 64


@dataclass(frozen=True, kw_only=True)
class BronzeSpec(TableSpec):
    """Storage configuration for a feed, including its ``name`` and ``policy`` for redelivered files."""

    name: str
    policy: Policy = KEEP_ALL


@dataclass(frozen=True)
class Delivery:
    """A batch of new files with their validation results, ready to load.

    ``tables`` has one row per file and ``part``, with ``source_name``, ``table_name``,
    ``ingestion_date``, ``column_names``, ``row_count`` and the rejection ``reason``. Its
    ``content`` columns are too large to store in the ledger. ``records_of`` expands any subset of
    ``tables`` into records with ``record_no`` and ``cell_values``, by exploding the first content
    column or, if there is none, through a join.
    """

    tables: DataFrame
    records_of: Callable[[DataFrame], DataFrame]
    content: tuple[str, ...] = ()

    def with_records(self, transform: Callable[[DataFrame], DataFrame]) -> "Delivery":
        """Return a copy of this delivery with ``transform`` applied to its records."""
        return replace(
            self, records_of=lambda tables_df: transform(self.records_of(tables_df))
        )


@contextmanager
def _materialize_chunks(
    tables: DataFrame, content: Sequence[str]
) -> Iterator[DataFrame]:
    """Stage parsed content once, with one row per table chunk starting at offset ``first_record``.

    Rows are sorted by table so each table's write scans only its own Parquet pages. The ledger
    write scans no content.
    """
    records_col, *other_cols = content
    chunk_size_sql = f"greatest({_MIN_PIECE_RECORDS}, int(ceil(array_size({records_col}) / {_MAX_PIECES})))"
    chunks_sql = f"""inline(transform(
        sequence(0, greatest(array_size({records_col}) - 1, 0), {chunk_size_sql}),
        first -> struct(
            first AS first_record,
            {"".join(f"if(first = 0, {name}, NULL) AS {name}," for name in other_cols)}
            if(reason IS NULL, slice({records_col}, first + 1, {chunk_size_sql}), NULL) AS {records_col})))"""
    chunks_df = tables.selectExpr(f"* EXCEPT ({', '.join(content)})", chunks_sql)
    with staged(chunks_df.sortWithinPartitions("table_name")) as staged_df:
        yield staged_df


class Bronze:
    """Manages a feed's tables, quarantine and ledger. Only one run may write to a feed at a time."""

    def __init__(self, spark: SparkSession, output: str, spec: BronzeSpec):
        self._spark, self._spec = spark, spec
        self._tables = BronzeTables(spark, output, spec)
        self._ledger = StoredTable(spark, f"{output}/ledger/{spec.name}")
        self._quarantine = StoredTable(spark, f"{output}/quarantine/{spec.name}")
        self._unfinished = f"{output}/ledger/_unfinished/{spec.name}"
        self._ledger_schema: StructType | None = None
        self._known_pages: list[list[TableLayout]] | None = None

    def exists(self) -> bool:
        return self._ledger.exists()

    def finished_files(self) -> DataFrame:
        return self._ledger.read("file_id bigint")

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Return the files that no completed run has processed."""
        if not self.exists():
            return files_df
        new_ids_df = files_df.select("file_id").join(
            self.finished_files(), "file_id", "left_anti"
        )
        return join_to_files(files_df, materialize(new_ids_df))

    def load(self, delivery: Delivery, run_time: datetime) -> None:
        """Load a delivery of :meth:`unseen` files, parsing and validating each file only once."""
        tables = delivery.tables.withColumns(
            {
                "stored_names": stored_names(self._spec.reserved_names()),
                "loaded_at": timestamp_ntz_literal(run_time),
            }
        )
        if content_cols := [
            name for name in delivery.content if name in tables.columns
        ]:
            with _materialize_chunks(tables, content_cols) as chunks_df:
                first_chunks_df = chunks_df.filter("first_record = 0").drop(
                    "first_record"
                )
                self._store(replace(delivery, tables=chunks_df), first_chunks_df)
        else:
            self._store(
                delivery, materialize(tables) if self._spec.policy.slot else tables
            )

    def ledger(self) -> DataFrame:
        return self._ledger.read(self._ledger_schema)

    def standing(self) -> DataFrame:
        """Return the active ledger entries: those loaded and not since superseded or revoked."""
        return self._spec.policy.standing(self.ledger())

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def tables(
        self, entries: DataFrame | None = None
    ) -> dict[tuple[str, str], DataFrame]:
        """Return the rows for ``entries`` (default: all active), keyed by source and table name."""
        entries = self.standing() if entries is None else entries
        layouts = [layout for batch in iter_layout_batches(entries) for layout in batch]
        read_tasks = (
            partial(self._tables.rows_of, entries, layout) for layout in layouts
        )
        table_keys = ((layout.source, layout.name) for layout in layouts)
        return dict(zip(table_keys, run_concurrently(self._spark, read_tasks)))

    def records(self) -> DataFrame:
        """Return active rows joined to their ledger entries, with ``cell_values`` in file column order."""
        entries = self.standing()
        column_types = {
            k: v for k, v in self._spec.columns.items() if k not in entries.columns
        }
        batch_dfs = (
            self._rows(batch, column_types).join(
                self._lookup(entries, batch), ENTRY_KEY
            )
            for batch in self._standing_pages()
        )
        return union_by_name(batch_dfs).selectExpr(
            "* EXCEPT (cells, table_no, file_places, table_places)",
            "transform(table_places, place -> cells[place]) AS cell_values",
        )

    def row_counts(self) -> DataFrame:
        """Return the ``stored_rows`` count per ``file_id`` by scanning the bronze tables."""
        df = union_by_name(self._rows(batch, {}) for batch in self._standing_pages())
        return df.groupBy("file_id").agg(count("*").alias("stored_rows"))

    def _standing_pages(self) -> list[list[TableLayout]]:
        return self._known_pages or list(iter_layout_batches(self.standing())) or [[]]

    def _rows(
        self, layouts: Sequence[TableLayout], column_types: ColumnTypes
    ) -> DataFrame:
        groups = self._tables.groups(layouts) or [[]]
        read_tasks = (
            partial(self._tables.all_rows, group, column_types) for group in groups
        )
        return union_by_name(run_concurrently(self._spark, read_tasks))

    @staticmethod
    def _lookup(entries: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
        """Build a lookup of entries and their layouts, the small side of the join to their rows."""
        return broadcast_if_small(
            with_layout(entries, layouts), compute_lookup_size(layouts)
        )

    def _store(self, delivery: Delivery, tables: DataFrame) -> None:
        policy = self._spec.policy
        metadata_df = tables.drop(*delivery.content)
        self._ledger_schema = StructType(list(metadata_df.schema)).add(
            "outcome", "string"
        )
        ledger_df = self.ledger() if self.exists() else None
        entries = policy.decide(metadata_df, ledger_df)
        if policy.slot or not delivery.content:
            entries = materialize(entries)
        if ledger_df is not None and entries.isEmpty():
            return

        # The tables can only contain rows not recorded in the ledger after an interrupted load.
        was_interrupted = bool(storage.list_child_names(self._spark, self._unfinished))
        marker_dir = ScratchFolder(self._spark, self._unfinished)
        storage.create_marker(self._spark, f"{marker_dir.path}/STARTED")
        single_batch, _ = run_concurrently(
            self._spark,
            [
                partial(
                    self._append_rows, delivery, filter_loaded(entries), was_interrupted
                ),
                partial(self._append_quarantine, tables, entries),
            ],
        )
        if policy.slot and (was_interrupted or ledger_df is not None):
            self._drop_replaced_rows(entries)
        # Write all entries for a source file to one Parquet file so it is recorded atomically.
        storage.create_writer(entries.repartition("file_id")).mode("append").parquet(
            self._ledger.path
        )
        marker_dir.discard()
        self._known_pages = (
            [single_batch] if ledger_df is None and single_batch else None
        )

    def _append_rows(
        self, delivery: Delivery, loaded_entries: DataFrame, only_missing: bool
    ) -> list[TableLayout] | None:
        """Append the rows for ``loaded_entries``. Return their layouts if they fit in one batch."""

        def extract_records(group: Sequence[TableLayout]) -> DataFrame:
            if not delivery.content:
                return delivery.records_of(self._lookup(loaded_entries, group))
            chunks_df = filter_accepted_rows(delivery.tables)
            if self._spec.policy.slot:
                entry_keys_df = self._lookup(loaded_entries, group).select(ENTRY_KEY)
                chunks_df = chunks_df.join(entry_keys_df, ENTRY_KEY, "left_semi")
            records_df = delivery.records_of(with_layout(chunks_df, group))
            return records_df.withColumn("record_no", expr("first_record + record_no"))

        def append_group(group: Sequence[TableLayout]) -> None:
            self._tables.append(extract_records(group), group, only_missing)

        single_batch = None
        for batch_index, batch in enumerate(iter_layout_batches(loaded_entries)):
            run_concurrently(
                self._spark,
                (partial(append_group, group) for group in self._tables.groups(batch)),
            )
            single_batch = None if batch_index else batch
        return single_batch

    def _append_quarantine(self, tables: DataFrame, entries: DataFrame) -> None:
        rejected_df = rejected(entries).selectExpr(
            *ENTRY_KEY,
            "file_path",
            "outcome",
            "reason",
            "int(NULL) line_no",
            "string(NULL) line",
        )
        if SKIPPED_LINES in tables.columns:
            skipped_lines_df = filter_accepted_rows(tables).selectExpr(
                *ENTRY_KEY,
                "file_path",
                "'quarantined' AS outcome",
                "'too_many_fields' AS reason",
                f"posexplode({SKIPPED_LINES}) AS (line_no, line)",
            )
            rejected_df = rejected_df.unionByName(skipped_lines_df)
        self._quarantine.append_missing(rejected_df, [*ENTRY_KEY, "line_no"])

    def _drop_replaced_rows(self, entries: DataFrame) -> None:
        """Delete the rows of files that are superseded, revoked or skipped given the new ``entries``."""
        policy = self._spec.policy
        ledger_df = self.ledger()
        active_entries = policy.standing(ledger_df.unionByName(entries))
        # A newly skipped file may already have rows written by an interrupted run.
        stale_entries = entries.filter("outcome = 'skipped'")
        if policy.revokes():
            revoked_entries = policy.standing(ledger_df).join(
                active_entries, ENTRY_KEY, "left_anti"
            )
            stale_entries = materialize(stale_entries.unionByName(revoked_entries))
        for stale_layouts in iter_layout_batches(stale_entries):
            retained_entries = active_entries.filter(
                col("table_name").isin([t.name for t in stale_layouts])
            )
            retained_layouts = {
                (t.source, t.name): t
                for batch in iter_layout_batches(retained_entries)
                for t in batch
            }
            rewrite_tasks = (
                partial(
                    self._tables.leave_out,
                    stale_entries,
                    t,
                    retained_layouts.get((t.source, t.name), t),
                )
                for t in stale_layouts
            )
            run_concurrently(self._spark, rewrite_tasks)
