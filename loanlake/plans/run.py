"""Execution context for a single job run."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanlake.sources.files import join_to_files
from loanlake.sources.tables import read_production, read_table
from loanlake.workspace import materialize, resolve_output_folder


@dataclass(frozen=True)
class Run:
    """The Spark session, input and output paths, and timestamp of a job run.

    ``routed_grid`` holds a feed's sheet rows if they have already been routed to that feed.
    """

    spark: SparkSession
    data_dir: str
    output: str
    time: datetime
    routed_grid: DataFrame | None = None

    @classmethod
    def start(
        cls, spark: SparkSession, data_dir: str, output: str | None, run_time: datetime
    ) -> "Run":
        return cls(spark, data_dir, resolve_output_folder(spark, output), run_time)

    @property
    def day(self) -> date:
        return self.time.date()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def production(self, name: str) -> DataFrame:
        return read_production(self.spark, self.data_dir, name)

    def grid_of(self, files: DataFrame) -> DataFrame:
        """Return the sheet rows of ``files``, materialized to avoid rescanning the full table."""
        if self.routed_grid is not None:
            return self.routed_grid
        return materialize(join_to_files(self.table("sheet_rows"), files))
