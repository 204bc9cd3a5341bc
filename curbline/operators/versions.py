"""Build trip version history by detecting changes between consecutive records of a trip.

``feed_seq`` is unique, so bucketing it into fixed-size ranges (sections) bounds the number of
records per trip in each section. For skewed trips, windows run within each section and then over
the section boundary rows only, so no window partition holds an entire trip that has more records
than the section size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.repeats import DuplicateKeys
from curbline.operators.rows import union_all
from curbline.schema import COMMON_COLUMNS
from curbline.storage.workspace import staged

SECTION_BITS = 20

_VALUE_COLUMNS = COMMON_COLUMNS[1:]


def with_previous_value(
    records: DataFrame, value: Column, section_bits: int = SECTION_BITS
) -> DataFrame:
    """Add ``preceding``: the lag of a non-null ``value`` per trip, ordered by ``feed_seq``."""
    section = _section_id(section_bits)
    section_window = Window.partitionBy("trip_id", section).orderBy("feed_seq")
    is_interior = F.lag(F.lit(True)).over(section_window) & F.lead(F.lit(True)).over(
        section_window
    )
    boundary_window = Window.partitionBy("trip_id", "_inside").orderBy("feed_seq")
    return (
        records.withColumns(
            {
                "preceding": F.lag(value).over(section_window),
                "_inside": F.when(is_interior, section),
            }
        )
        .withColumn(
            "preceding", F.coalesce("preceding", F.lag(value).over(boundary_window))
        )
        .drop("_inside")
    )


def build_trip_version_history(
    history: DataFrame, feed: DataFrame, section_bits: int = SECTION_BITS
) -> DataFrame:
    """Return every trip version with its validity interval and ``changed_columns`` (SCD Type 2).

    Both inputs must have parsed timestamps. A trip's historical row sorts first and has a null
    ``valid_from``. A record identical to the previous one is dropped as a duplicate, while
    reverting to earlier values creates a new version.

    Single-record trips are not shuffled. Other trips are shuffled once, unless their record count
    exceeds the section size. The inputs are scanned several times and must not change between scans.
    """
    history_records = history.select(*COMMON_COLUMNS)
    feed_records = feed.select(
        *COMMON_COLUMNS, "feed_seq", F.col("received_at").alias("valid_from")
    )
    sources = [
        records.filter(F.isnotnull("trip_id"))
        for records in (history_records, feed_records)
    ]
    duplicate_keys = DuplicateKeys.of(sources, "trip_id")
    single_record_trips, multi_record_trips = duplicate_keys.split(sources)
    version_dfs = [_build_single_versions(single_record_trips)]
    if duplicate_keys.exceed(2**section_bits):
        multi_record_trips, skewed_trips = duplicate_keys.split(
            [multi_record_trips], 2**section_bits
        )
        version_dfs.append(_build_versions_by_section(skewed_trips, section_bits))
    return union_all([*version_dfs, _build_versions_by_trip(multi_record_trips)])


def _build_single_versions(records: DataFrame) -> DataFrame:
    versions = records.withColumn("changed_columns", F.lit(None).cast("string"))
    return _select_version_columns(versions, F.lit(1), F.lit(None))


def _build_versions_by_trip(records: DataFrame) -> DataFrame:
    """Build versions with a per-trip window; change detection drops duplicate historical rows."""
    trip_window = Window.partitionBy("trip_id").orderBy("feed_seq")
    versions = _detect_changes(
        records.withColumn(
            "preceding", F.lag(F.struct(*_VALUE_COLUMNS)).over(trip_window)
        )
    )
    return _select_version_columns(
        versions,
        F.row_number().over(trip_window),
        F.lead("valid_from").over(trip_window),
    )


def _build_versions_by_section(records: DataFrame, section_bits: int) -> DataFrame:
    """Build versions for skewed trips with per-section windows.

    Duplicate historical rows would all fall into one section, so records are deduplicated first.
    """
    lagged = with_previous_value(
        records.distinct(), F.struct(*_VALUE_COLUMNS), section_bits
    )
    versions = staged(
        _detect_changes(lagged).withColumn("section", _section_id(section_bits))
    )

    trip_window = Window.partitionBy("trip_id").orderBy("section")
    section_stats = (
        versions.groupBy("trip_id", "section")
        .agg(
            F.count("*").alias("opened"),
            F.min_by("valid_from", "feed_seq").alias("first_from"),
        )
        .withColumn("earlier", F.sum("opened").over(trip_window) - F.col("opened"))
        .withColumn("next_from", F.lead("first_from").over(trip_window))
    )
    section_window = Window.partitionBy("trip_id", "section").orderBy("feed_seq")
    return _select_version_columns(
        versions.join(section_stats, ["trip_id", "section"]),
        F.col("earlier") + F.row_number().over(section_window),
        F.coalesce(F.lead("valid_from").over(section_window), "next_from"),
    )


def _detect_changes(records: DataFrame) -> DataFrame:
    """Add ``changed_columns`` and keep records whose ``preceding`` is null or has different values."""
    changes = (
        F.when(~F.col(name).eqNullSafe(F.col("preceding")[name]), name)
        for name in _VALUE_COLUMNS
    )
    changed_columns = F.when(F.isnotnull("preceding"), F.concat_ws(",", *changes))
    return (
        records.withColumn("changed_columns", changed_columns)
        .filter(~F.col("changed_columns").eqNullSafe(""))
        .drop("preceding")
    )


def _select_version_columns(
    records: DataFrame, version_no: Column, valid_to: Column
) -> DataFrame:
    return records.select(
        "trip_id",
        version_no.cast("int").alias("version_no"),
        "feed_seq",
        "valid_from",
        valid_to.alias("valid_to"),
        "changed_columns",
        *_VALUE_COLUMNS,
    )


def _section_id(bits: int) -> Column:
    return F.coalesce(F.shiftright("feed_seq", bits), F.lit(-(2**63)))
