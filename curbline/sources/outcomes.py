"""Helpers for storing trips and rejected lines in one table, partitioned by outcome.

This needs only one pass over the raw text. The ``outcome=loaded`` partition holds the trips, and
the other partitions, one per rejection reason, form the quarantine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME = "outcome"
LOADED = "loaded"


@dataclass(frozen=True)
class IngestionResult:
    """The stored output of a load: typed ``trips`` and quarantined rows in ``set_aside``."""

    trips: DataFrame
    set_aside: DataFrame


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Replace a reader's ``fault`` column with the ``outcome`` partition column."""
    return parsed_df.withColumn(OUTCOME, F.coalesce("fault", F.lit(LOADED))).drop(
        "fault"
    )


def split_by_outcome(stored_df: DataFrame) -> IngestionResult:
    """Split stored lines into trips and quarantined rows; each scans only its own partitions."""
    is_loaded = F.col(OUTCOME) == LOADED
    return IngestionResult(
        stored_df.filter(is_loaded).drop("line", OUTCOME), stored_df.filter(~is_loaded)
    )
