"""Report definition and helpers for publishing a set of sheets under a report name and date."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanlake.operators.columns import union_by_name
from loanlake.parallel import run_concurrently
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets, publish


def first_sheet(sheets: Sheets) -> DataFrame:
    return next(iter(sheets.values()))


def all_sheets(sheets: Sheets) -> DataFrame:
    return union_by_name(sheets.values())


def publish_report(
    run: Run, name: str, sheets: Sheets, label: date | str | None = None
) -> dict[str, DataFrame]:
    """Publish sheets to ``reports/<name>/<label>``, where ``label`` defaults to the run date."""
    return publish(run.spark, f"{run.output}/reports/{name}/{label or run.day}", sheets)


def row_count_line(run: Run, written: DataFrame | None, **labels) -> DataFrame:
    """Return one row with ``labels`` and the sheet's row count (null if no sheet was written)."""
    if written is None:
        count_df = run.spark.range(1, numPartitions=1).selectExpr(
            "bigint(NULL) AS row_count"
        )
    else:
        count_df = written.selectExpr("count(*) AS row_count")
    return count_df.select(
        *(lit(value).alias(name) for name, value in labels.items()), "*"
    )


@dataclass(frozen=True)
class Report:
    """A report that can be requested by name. ``result`` maps its sheets to the returned DataFrame."""

    name: str
    build: Callable[[Run], Sheets]
    result: Callable[[Sheets], DataFrame] = first_sheet
    is_gated: bool = True

    def publish(self, run: Run) -> DataFrame:
        """Build and publish the sheets under the run date, and return the published result."""
        return self.publish_for(run, [run.day])[0]

    def publish_for(self, run: Run, report_dates: Sequence[date]) -> list[DataFrame]:
        """Build the sheets once and publish them under each date in ``report_dates``."""
        sheets = self.build(run)
        publish_tasks = (
            partial(publish_report, run, self.name, sheets, day) for day in report_dates
        )
        return [
            self.result(published_sheets)
            for published_sheets in run_concurrently(run.spark, publish_tasks)
        ]
