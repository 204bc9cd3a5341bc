"""Pre-aggregate trips into cells (one row per group) so that analyses can share a single scan.

The aggregate functions here return the same result for trips and for their cells. All except
:func:`count` require the cells to include the measure's matching :func:`build_aggregates` columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TRIP_COUNT_COLUMN = "condensed_trips"
_GROUPING_COLUMN = "condensed_by"


def build_aggregates(
    measures: Sequence[str], *agg_funcs: Callable[[str], Column]
) -> list[Column]:
    """Build partial aggregates of each measure with ``F.count``, ``F.sum``, ``F.min`` or ``F.max``."""
    return [
        func(name).alias(f"{func.__name__}_{name}")
        for name in measures
        for func in agg_funcs
    ]


def aggregate_grouping_sets(
    trips: DataFrame, grouping_sets: Sequence[Sequence[str]], *agg_exprs: Column
) -> DataFrame:
    """Aggregate trips over all ``grouping_sets`` in one scan. Use :func:`by` to select one set."""
    keys = sorted(set().union(*grouping_sets))
    label = F.concat_ws(",", *(F.when(F.grouping(key) == 0, key) for key in keys))
    return trips.groupingSets(grouping_sets, *keys).agg(
        label.alias(_GROUPING_COLUMN), _trip_count(), *agg_exprs
    )


def by(cells: DataFrame, grouping_set: Sequence[str]) -> DataFrame:
    """Filter to the cells of one ``grouping_set``, which together cover each trip exactly once."""
    return cells.filter(F.col(_GROUPING_COLUMN) == ",".join(sorted(grouping_set)))


def aggregate_all(trips: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate all trips into a single cell. Empty input produces no rows."""
    return trips.agg(_trip_count(), *agg_exprs).filter(F.col(_TRIP_COUNT_COLUMN) > 0)


def count(rows: DataFrame) -> Column:
    """Return the number of trips."""
    return (
        F.zeroifnull(F.sum(_TRIP_COUNT_COLUMN))
        if _is_preaggregated(rows)
        else F.count("*")
    )


def nulls(rows: DataFrame, measure: str) -> Column:
    """Return the number of trips with a null ``measure``, or null if there are no trips."""
    if _is_preaggregated(rows):
        return F.sum(F.col(_TRIP_COUNT_COLUMN) - F.col(f"count_{measure}"))
    return F.sum(F.isnull(measure).cast("long"))


def minimum(rows: DataFrame, measure: str) -> Column:
    """Return the minimum of ``measure`` across trips."""
    return F.min(f"min_{measure}" if _is_preaggregated(rows) else measure)


def maximum(rows: DataFrame, measure: str) -> Column:
    """Return the maximum of ``measure`` across trips."""
    return F.max(f"max_{measure}" if _is_preaggregated(rows) else measure)


def mean(rows: DataFrame, measure: str, value: Column | None = None) -> Column:
    """Return the mean of ``measure``, ignoring nulls. Pass ``value`` to define a derived measure."""
    if _is_preaggregated(rows):
        return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}"))
    return F.avg(measure if value is None else value)


def _trip_count() -> Column:
    return F.count("*").alias(_TRIP_COUNT_COLUMN)


def _is_preaggregated(rows: DataFrame) -> bool:
    return _TRIP_COUNT_COLUMN in rows.columns
