"""Data quality reports for raw trips and the feed, before any warehouse filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.keys import surrogate_key
from curbline.operators.cleaning import is_complete
from curbline.operators.rows import union_all
from curbline.operators.versions import with_previous_value
from curbline.schema import COMMON_COLUMNS, START_TIME

MAX_DELAY_HOURS = 24


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts for each column of a flat DataFrame.

    Columns of the same type are unpivoted and counted together. Each column is read once, numbers
    are not cast to strings, and partial aggregation reduces a frequent value to one count per task.
    """

    def count_values(dtype: str) -> DataFrame:
        columns = [name for name, col_dtype in df.dtypes if col_dtype == dtype]
        is_empty = F.col("value") == "" if dtype == "string" else F.lit(False)
        return (
            df.unpivot([], columns, "column_name", "value")
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("rows"))
            .withColumns({"is_null": F.isnull("value"), "is_empty": is_empty})
            .drop("value")
        )

    def count_rows_where(flag_col: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col(flag_col), F.col("rows"))))

    # Ensure every column appears in the report even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return (
        union_all(map(count_values, sorted({dtype for _, dtype in df.dtypes})))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where("is_null").alias("null_count"),
            count_rows_where("is_empty").alias("empty_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.try_divide(count_rows_where("is_null"), F.sum("rows")).alias(
                "null_share"
            ),
        )
    )


def reconcile_by_day(trips: DataFrame) -> DataFrame:
    """Reconcile raw and fact row counts per start date, breaking down dropped rows by reason."""
    is_dropped = ~is_complete()
    is_company_null = F.isnull("company")
    return trips.groupBy(F.col(START_TIME).cast("date").alias("trip_date")).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_company_null).alias("lost_company"),
        F.count_if(is_dropped & ~is_company_null).alias("lost_payment"),
        F.count_if(~is_dropped).alias("fact_rows"),
        (F.count("*") - F.count_distinct("trip_id")).alias("repeated_rows"),
        F.zeroifnull(F.sum(F.when(is_dropped, F.col("fare")))).alias("lost_fare"),
    )


def is_late(max_delay_hours: int = MAX_DELAY_HOURS) -> Column:
    """Flag feed records received more than ``max_delay_hours`` after the trip started."""
    return F.col("received_at") > F.timestamp_add(
        "HOUR", F.lit(max_delay_hours), START_TIME
    )


def build_feed_delivery_report(
    feed: DataFrame, max_delay_hours: int = MAX_DELAY_HOURS
) -> DataFrame:
    """Count new trips, corrections, resends, late records and undated records per received date.

    A trip's first record is new. Each later record is a resend if it equals the previous one, and
    a correction otherwise, even if it reverts the trip to earlier values.
    """
    records = feed.select(
        "trip_id",
        "feed_seq",
        F.col("received_at").cast("date").alias("received_date"),
        surrogate_key(*COMMON_COLUMNS).alias("content"),
        is_late(max_delay_hours).alias("late"),
        F.isnull(START_TIME).alias("undated"),
    )
    content_hash = F.col("content")
    previous_hash = F.col("preceding")
    return (
        with_previous_value(records, content_hash)
        .groupBy("received_date")
        .agg(
            F.count("*").alias("records"),
            F.count_if(previous_hash.isNull()).alias("new_trips"),
            F.count_if(previous_hash != content_hash).alias("corrections"),
            F.count_if(previous_hash == content_hash).alias("resends"),
            F.count_if("late").alias("late_records"),
            F.count_if("undated").alias("undated_records"),
        )
    )
