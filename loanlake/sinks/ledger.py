"""Load policies that determine which deliveries are active.

A feed's ledger is append-only, with one entry per table in each processed file. An entry records
the file's origin, column names, row count and ``outcome``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lit

from loanlake.operators.gates import filter_accepted_rows
from loanlake.operators.joins import prepare_for_skew_join
from loanlake.operators.picks import top_n_per_key
from loanlake.sources.files import FILE_ORDER

# ``part`` distinguishes multiple tables within one file, such as sheets or archive members.
ENTRY_KEY = ["file_id", "part"]


@dataclass(frozen=True)
class Policy:
    """Deduplication policy for files that share a key, defined by the ``slot`` columns."""

    slot: tuple[str, ...] = ()
    latest_wins: bool = False
    rejected_compete: bool = False

    def decide(self, tables_df: DataFrame, ledger_df: DataFrame | None) -> DataFrame:
        """Assign each new table an outcome: ``loaded``, ``quarantined`` or ``skipped``."""
        if not self.slot:
            return tables_df.selectExpr(
                "*", "if(reason IS NULL, 'loaded', 'quarantined') AS outcome"
            )
        candidates_df = self._claims(tables_df, is_new=True)
        if ledger_df is not None:
            candidates_df = candidates_df.unionByName(
                self._claims(ledger_df, is_new=False)
            )
        selected_df = self._winners(candidates_df).selectExpr(
            *ENTRY_KEY, "true AS wins"
        )
        skip_reason = "superseded" if self.latest_wins else "already_loaded"
        return tables_df.join(selected_df, ENTRY_KEY, "left").selectExpr(
            "* EXCEPT (reason, wins)",
            f"coalesce(reason, if(wins, NULL, '{skip_reason}')) AS reason",
            "if(reason IS NULL, if(wins, 'loaded', 'skipped'), 'quarantined') AS outcome",
        )

    def standing(self, ledger_df: DataFrame) -> DataFrame:
        """Return the loaded entries that have not been superseded by a later file."""
        return filter_loaded(
            self._winners(ledger_df) if self.latest_wins else ledger_df
        )

    def revokes(self) -> bool:
        """Return whether a loaded entry can later become inactive."""
        return self.latest_wins

    def _claims(self, entries: DataFrame, is_new: bool) -> DataFrame:
        columns = dict.fromkeys([*ENTRY_KEY, *self.slot, *FILE_ORDER, "reason"])
        return entries.selectExpr(*columns, f"{is_new} AS is_new")

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        order_by = (
            map(desc, FILE_ORDER)
            if self.latest_wins
            else map(asc, ("is_new", *FILE_ORDER))
        )
        eligible_df = (
            candidates_df
            if self.rejected_compete
            else filter_accepted_rows(candidates_df)
        )
        return top_n_per_key(eligible_df, self.slot, list(order_by))


@dataclass(frozen=True, kw_only=True)
class AllOrNothing(Policy):
    """Loads all accepted deliveries for a ``slot`` key, or none if any has the ``fatal`` reason.

    A fatal rejection can arrive at any time, and revokes the rows already loaded for that key.
    """

    fatal: str

    def decide(self, tables_df: DataFrame, ledger_df: DataFrame | None) -> DataFrame:
        failed_keys_df = self._failed(tables_df)
        if ledger_df is not None:
            failed_keys_df = failed_keys_df.union(self._failed(ledger_df))
        withheld_df = prepare_for_skew_join(failed_keys_df.distinct()).withColumn(
            "is_withheld", lit(True)
        )
        return tables_df.join(withheld_df, list(self.slot), "left").selectExpr(
            "* EXCEPT (reason, is_withheld)",
            "coalesce(reason, if(is_withheld, 'withheld', NULL)) AS reason",
            "if(reason IS NULL, if(is_withheld, 'skipped', 'loaded'), 'quarantined') AS outcome",
        )

    def standing(self, ledger_df: DataFrame) -> DataFrame:
        failed_keys_df = prepare_for_skew_join(self._failed(ledger_df).distinct())
        return filter_loaded(ledger_df).join(
            failed_keys_df, list(self.slot), "left_anti"
        )

    def revokes(self) -> bool:
        return True

    def _failed(self, entries: DataFrame) -> DataFrame:
        return entries.filter(col("reason") == self.fatal).select(*self.slot)


# Append every accepted file without deduplication.
KEEP_ALL = Policy()

# Keep only the latest version of each path, even if that version is rejected.
CURRENT_VERSION = Policy(
    ("bucket_name", "file_path", "part"), True, rejected_compete=True
)


def keep_first_per(*key_cols: str) -> Policy:
    """Return a policy that loads the earliest accepted file per key and never overwrites it."""
    return Policy(key_cols)


def keep_latest_per(*key_cols: str) -> Policy:
    """Return a policy that keeps the latest accepted file per key, regardless of arrival order."""
    return Policy(key_cols, latest_wins=True)


def filter_loaded(entries: DataFrame) -> DataFrame:
    return entries.filter("outcome = 'loaded'")
