"""Star schema with a trip fact table, a company dimension and a table of payment tuples.

Surrogate keys are hashes of natural keys, so they are computed per row and the fact table, the
largest in the warehouse, is built without a join or shuffle. On a rare hash collision between two
dimension members, one gets a fallback ID, and only those overrides are joined.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.keys import surrogate_key
from curbline.operators.cleaning import fill_outside_areas, is_complete
from curbline.operators.joins import broadcast_if_small, skew_aware_join
from curbline.schema import (
    DROPOFF_POINT,
    PAYMENT_COLUMNS,
    PICKUP_POINT,
    ROUTE_COLUMNS,
    TIME_COLUMNS,
)
from curbline.storage.workspace import checkpoint

FACT_TABLE = "trip_fact"
FACT_COLUMNS = (
    *TIME_COLUMNS,
    "trip_miles",
    "company_id",
    "transaction_id",
    "payment_type",
    *PICKUP_POINT,
    *DROPOFF_POINT,
    *ROUTE_COLUMNS,
    "trip_seconds",
)
DETAIL_COLUMNS = (*TIME_COLUMNS, "trip_miles", "company", *PAYMENT_COLUMNS)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row and one surrogate key per distinct natural key."""

    table: str
    natural_key: tuple[str, ...]
    id_column: str


COMPANIES = Dimension("company_dim", ("company",), "company_id")
TRANSACTIONS = Dimension("transaction_fact", PAYMENT_COLUMNS, "transaction_id")
DIMENSIONS = (COMPANIES, TRANSACTIONS)
TABLE_NAMES = (COMPANIES.table, TRANSACTIONS.table, FACT_TABLE)


@dataclass(frozen=True)
class StarSchema:
    """The three warehouse tables."""

    companies: DataFrame
    transactions: DataFrame
    trips: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(
            zip(
                TABLE_NAMES,
                (self.companies, self.transactions, self.trips),
                strict=True,
            )
        )


def company_dim(trips: DataFrame) -> DataFrame:
    """Return each distinct company, including null, with its ``company_id``."""
    return build_new_dimension_members(trips, COMPANIES)


def transaction_fact(trips: DataFrame) -> DataFrame:
    """Return each distinct combination of amounts and payment type with its ``transaction_id``."""
    return build_new_dimension_members(trips, TRANSACTIONS)


def build_new_dimension_members(
    trips: DataFrame, dimension: Dimension, known: DataFrame | None = None
) -> DataFrame:
    """Return the ``dimension`` members in ``trips`` but not ``known``, each with an unused ID."""
    key_cols = dimension.natural_key
    id_column = dimension.id_column
    candidates = trips.select(*key_cols, F.lit(True).alias("is_new"))
    default_id, fallback_id = _candidate_ids(dimension)
    if known is not None:
        candidates = checkpoint(candidates.distinct())
        # Only existing members that share a candidate's hash matter, so avoid shuffling the rest.
        candidate_hashes = broadcast_if_small(
            candidates.select(default_id.alias("claim"))
        )
        existing_matches = known.join(
            candidate_hashes, default_id == F.col("claim"), "left_semi"
        )
        candidates = candidates.union(existing_matches.select(*key_cols, F.lit(False)))
    members = candidates.groupBy(*key_cols).agg(F.every("is_new").alias("is_new"))
    collision_rank = F.row_number().over(
        Window.partitionBy(default_id).orderBy("is_new", *key_cols)
    )
    assigned_id = F.when(collision_rank == 1, default_id).otherwise(fallback_id)
    return members.withColumn(id_column, assigned_id).filter("is_new").drop("is_new")


def trip_fact(
    trips: DataFrame,
    companies: DataFrame | None = None,
    transactions: DataFrame | None = None,
    keep_incomplete: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Build one fact row per cleaned trip, with both surrogate keys and area 0 outside the city.

    Trips missing a company or a payment value are dropped unless ``keep_incomplete`` is set.
    Pass the stored dimensions to keep the IDs consistent with them after a hash collision.
    ``carry`` lists passthrough columns of ``trips`` to prepend to the output.
    """
    if not keep_incomplete:
        trips = trips.filter(is_complete())
    trips = _with_surrogate_key(
        _with_surrogate_key(trips, COMPANIES, companies), TRANSACTIONS, transactions
    )
    return fill_outside_areas(trips).select(*carry, *FACT_COLUMNS)


def with_fares(star: StarSchema) -> DataFrame:
    """Join each trip's fare onto the trip fact table."""
    fares = star.transactions.select("transaction_id", "fare")
    return skew_aware_join(star.trips, fares, ["transaction_id"])


def join_dimensions(star: StarSchema) -> DataFrame:
    """Join the company and payment attributes onto the trip fact table."""
    trips_with_payments = skew_aware_join(
        star.trips.drop("payment_type"), star.transactions, ["transaction_id"]
    )
    return skew_aware_join(trips_with_payments, star.companies, ["company_id"])


def trip_details(star: StarSchema) -> DataFrame:
    """Return one denormalized row per trip with its times, distance, company and payment."""
    return join_dimensions(star).select(*DETAIL_COLUMNS)


def _candidate_ids(dimension: Dimension) -> tuple[Column, Column]:
    """Return the default surrogate key and the salted fallback used on a hash collision."""
    return surrogate_key(*dimension.natural_key), surrogate_key(
        *dimension.natural_key, salt=1
    )


def _with_surrogate_key(
    trips: DataFrame, dimension: Dimension, members: DataFrame | None
) -> DataFrame:
    id_column, (default_id, fallback_id) = dimension.id_column, _candidate_ids(
        dimension
    )
    collisions = (
        None if members is None else members.filter(F.col(id_column) != default_id)
    )
    if collisions is None or collisions.isEmpty():
        return trips.withColumn(id_column, default_id)
    candidate_ids = {"first_id": default_id, "second_id": fallback_id}
    id_overrides = collisions.withColumns(candidate_ids).select(
        *candidate_ids, id_column
    )
    return (
        skew_aware_join(
            trips.withColumns(candidate_ids), id_overrides, list(candidate_ids), "left"
        )
        .withColumn(id_column, F.coalesce(id_column, "first_id"))
        .drop(*candidate_ids)
    )
