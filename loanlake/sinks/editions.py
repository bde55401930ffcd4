"""Atomic, versioned publishing of outputs such as the sheets of a report.

Each run writes a new edition directory and adds a commit marker on completion. Readers use the
latest committed edition, so a rerun replaces the output and an interrupted run has no effect.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loanlake import storage
from loanlake.parallel import run_concurrently

Sheets = Mapping[str, DataFrame]

_PUBLISH_MARKER = "_PUBLISHED"


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new edition and commit it if the block exits without an error."""
    existing_editions = _list_editions(spark, folder)
    version = int(existing_editions[-1].split("-")[1]) + 1 if existing_editions else 1
    edition_path = f"{folder}/edition-{version:08d}-{uuid.uuid4().hex[:8]}"
    yield edition_path
    storage.create_marker(spark, f"{edition_path}/{_PUBLISH_MARKER}")


def get_current_edition(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed edition, or ``None`` if there is none."""
    for name in reversed(_list_editions(spark, folder)):
        if storage.exists(spark, f"{folder}/{name}/{_PUBLISH_MARKER}"):
            return f"{folder}/{name}"
    return None


def publish(spark: SparkSession, folder: str, sheets: Sheets) -> dict[str, DataFrame]:
    """Write one Parquet dataset per sheet as a new edition, and return the sheets as written."""

    def write_sheet(path: str, df: DataFrame) -> DataFrame:
        storage.create_writer(df).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with new_edition(spark, folder) as edition_path:
        written_dfs = run_concurrently(
            spark,
            (
                partial(write_sheet, f"{edition_path}/{storage.path_segment(name)}", df)
                for name, df in sheets.items()
            ),
        )
    return dict(zip(sheets, written_dfs))


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the current edition's sheets by name, or an empty dict if nothing is published."""
    edition_path = get_current_edition(spark, folder)
    names = storage.list_child_names(spark, edition_path) if edition_path else []
    return {
        unquote(name): spark.read.parquet(f"{edition_path}/{name}")
        for name in names
        if name != _PUBLISH_MARKER
    }


def _list_editions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in storage.list_child_names(spark, folder)
        if name.startswith("edition-")
    ]
