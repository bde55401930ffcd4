"""A versioned (SCD Type 2) history of property valuations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, max_by, struct

from loanlake.functions.dates import to_utc_instant
from loanlake.operators.ordering import range_partition_and_sort, with_adjacent_value
from loanlake.operators.picks import top_n_per_key
from loanlake.plans.ingest.csv_feeds import PROPERTY_DATA_FEED, extract_property_dataset
from loanlake.sinks.tables import StoredTable
from loanlake.sinks.upserts import MergedTable
from loanlake.sources.csv_files import explode_csv_records, parse_valid_csv_tables
from loanlake.sources.files import split_by_arrival
from loanlake.sources.headers import expand_cells_to_columns, align_columns
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize, resolve_output_folder

# A version gets a new revision whenever it changes, and a tombstone if a late file invalidates it.
_VERSION_KEY = ["property_id", "valid_from"]
_VERSION_COLUMNS = [*_VERSION_KEY, "valid_to", "isactive", "price_mean"]
_REVISIONS_SCHEMA = """property_id string, valid_from timestamp, valid_to timestamp, isactive boolean,
    price_mean string, revision int, is_withdrawn boolean"""
_OBSERVATION_COLUMNS = ["property_id", "price_mean"]


def extract_observations(files: DataFrame) -> DataFrame:
    """Return the last valuation per property in each file, timestamped with the file's arrival."""
    valuations = files.filter(PROPERTY_DATA_FEED.claims).filter(
        extract_property_dataset() == "value_info"
    )
    tables = parse_valid_csv_tables(
        valuations.withColumn("valid_from", to_utc_instant("updated_at"))
    )
    return (
        expand_cells_to_columns(
            explode_csv_records(align_columns(tables, _OBSERVATION_COLUMNS)),
            _OBSERVATION_COLUMNS,
        )
        .filter("property_id IS NOT NULL")
        .groupBy("property_id", "valid_from", "file_id")
        .agg(max_by("price_mean", "record_no").alias("price_mean"))
    )


def build_value_versions(observations: DataFrame) -> DataFrame:
    """Build one version for each property's first observation and for each change in its value."""
    key = ["property_id"]
    deduplicated = observations.groupBy(*key, "valid_from").agg(
        max_by("price_mean", "file_id").alias("price_mean")
    )
    ordered = range_partition_and_sort(deduplicated, [*key, "valid_from"])
    changes = with_adjacent_value(ordered, "before", struct("price_mean"), key).filter(
        "before IS NULL OR NOT before.price_mean <=> price_mean"
    )
    versions = with_adjacent_value(
        materialize(changes), "valid_to", col("valid_from"), key, following=True
    )
    return versions.selectExpr(
        *deduplicated.columns, "valid_to", "valid_to IS NULL AS isactive"
    )


def versions_table(spark: SparkSession, output: str) -> MergedTable:
    def get_latest_revisions(rows: DataFrame) -> DataFrame:
        return top_n_per_key(rows, _VERSION_KEY, [desc("revision")])

    path = f"{output}/curated/property_values"
    return MergedTable(
        spark, path, _REVISIONS_SCHEMA, "property_id", get_latest_revisions
    )


class ValueHistory:
    """The stored valuation history and the observation log used to recompute it.

    A late-arriving file can split a version or move its start earlier. Distinguishing these cases
    requires the observations that did not start a version, so those are logged too.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._log = StoredTable(spark, f"{output}/curated/property_observations")
        self._versions = versions_table(spark, output)

    def read(self) -> DataFrame:
        return self._versions.read().filter("NOT is_withdrawn").select(_VERSION_COLUMNS)

    def merge(self, files: DataFrame) -> None:
        """Log the observations in ``files`` and upsert the versions that change as a result."""
        observations = materialize(extract_observations(files))
        self._log.append_missing(observations, ["file_id", "property_id"])
        affected_ids = observations.select("property_id").distinct()
        log = self._log.read(observations.schema).join(
            affected_ids, "property_id", "left_semi"
        )
        stored = materialize(self._versions.read(affected_ids))
        old_versions = stored.filter("NOT is_withdrawn").select(_VERSION_COLUMNS)
        new_versions = materialize(build_value_versions(log).select(_VERSION_COLUMNS))
        changes = new_versions.subtract(old_versions).selectExpr(
            "*", "false AS is_withdrawn"
        )
        tombstones = old_versions.join(
            new_versions, _VERSION_KEY, "left_anti"
        ).selectExpr("*", "true AS is_withdrawn")
        (revision,) = stored.selectExpr("coalesce(max(revision), 0) + 1").first()
        self._versions.merge(
            changes.unionByName(tombstones).withColumn("revision", lit(revision))
        )


def property_value_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load_cutoffs: Sequence[datetime] = (datetime(2024, 6, 1),),
) -> DataFrame:
    """Maintain a history of property valuations, closing the old version when the value changes.

    Files are merged in batches ending at ``load_cutoffs``.
    """
    history = ValueHistory(spark, resolve_output_folder(spark, output))
    for files in split_by_arrival(
        read_table(spark, data_dir, "stored_files"), load_cutoffs
    ):
        history.merge(files)
    return history.read()
