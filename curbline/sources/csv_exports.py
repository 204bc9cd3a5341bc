"""Readers for CSV trip exports, which have a header and 23 positional trip columns.

Header names vary between exports and are ignored. Only the column count is validated: a file with
a different count has a different schema, so none of its lines can be mapped to trip columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curbline.functions.csv_text import split_fields
from curbline.operators.cleaning import normalize_columns, parse_numbers
from curbline.operators.rows import union_all
from curbline.schema import TRIP_COLUMNS, TRIP_TEXT_SCHEMA, TRIP_WIDTH
from curbline.sources.text_files import scan_files, scan_lines
from curbline.storage.workspace import checkpoint

# Reason codes for malformed lines.
FILE_WIDTH = "file_width"
LINE_WIDTH = "line_width"
BAD_NUMBER = "bad_number"

# Quoted fields may contain commas, and embedded quotes are escaped by doubling. Without the last
# option, the parser treats NUL as an escape character and drops it.
_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Exceeding ``maxColumns`` fails the job in any parse mode, and a file with missing line breaks
# easily exceeds the default.
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "line",
    "columnPruning": "false",
    "maxColumns": "1000000",
}

_BLANK_LINE_PATTERN = r"\A[\x00-\x20]++\z"
_FILE_COLUMNS = ("file_name", "file_path")


@dataclass(frozen=True)
class ExportOverview:
    """Details that Spark's CSV reader silently skips, collected without parsing data lines.

    ``files`` lists every file with its ``header_width`` and whether it is ``accepted`` as a trip
    export. ``blank_lines`` holds the whitespace-only lines.
    """

    files: DataFrame
    blank_lines: DataFrame


def inspect_exports(spark: SparkSession, folder: str) -> ExportOverview:
    """Build an :class:`ExportOverview` of the exports in ``folder``."""
    line, position = F.col("line"), F.col("position")
    blank_line = F.when(
        line.rlike(_BLANK_LINE_PATTERN), F.struct(position, line)
    ).alias("blank")
    first_split_position = F.when(F.col("block") == 0, position)
    # Aggregating the field count instead of the line allows a hash aggregate rather than a sort.
    header_width = F.min_by(F.array_size(split_fields(line)), first_split_position)
    summary_df = checkpoint(
        scan_lines(spark, folder)
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy(*_FILE_COLUMNS, blank_line)
        .agg(header_width.alias("width"), F.min(first_split_position).alias("position"))
    )
    files = summary_df.groupBy(*_FILE_COLUMNS).agg(
        F.min_by("width", position).alias("header_width")
    )
    return ExportOverview(
        files.withColumn("accepted", F.col("header_width") == TRIP_WIDTH),
        summary_df.filter(F.isnotnull("blank")).select(*_FILE_COLUMNS, "blank.line"),
    )


def scan_exports(
    spark: SparkSession, folder: str, overview: ExportOverview
) -> DataFrame:
    """Read non-empty data lines as typed rows, plus all non-empty lines of rejected files.

    ``fault`` is null for a valid trip; otherwise it holds the rejection reason and ``line`` keeps
    the raw text. ``corrupt`` flags rows in which an unparseable number was set to null.
    """
    # Spark lists all files before a scan anyway. Filtering on literal paths lets each scan prune files.
    rejected_files = (
        overview.files.filter(~F.col("accepted")).select("file_path").collect()
    )
    is_rejected = F.col("file_path").isin([file.file_path for file in rejected_files])

    # With an all-string schema, the reader rejects a line only if its field count is wrong.
    schema = StructType([*TRIP_TEXT_SCHEMA, StructField("line", StringType())])
    raw_df = scan_files(spark, folder, "csv", schema, **_DIALECT, **_PERMISSIVE_OPTIONS)
    line_dfs = [
        parse_numbers(raw_df.filter(~is_rejected), flag="corrupt"),
        overview.blank_lines.filter(~is_rejected),
        scan_lines(spark, folder).filter(is_rejected & (F.col("line") != "")),
    ]
    rejection_reason = F.when(is_rejected, FILE_WIDTH).when(
        F.isnotnull("line"), LINE_WIDTH
    )
    return union_all(line_dfs, allow_missing=True).select(
        "file_name", *TRIP_COLUMNS, "corrupt", "line", rejection_reason.alias("fault")
    )


def read_trips_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read trips from a CSV export file or directory, leaving timestamps as strings.

    Files and lines with the wrong column count are dropped. With ``infer``, Spark infers the column
    types instead, which costs a second scan and skips those checks.
    """
    if infer:
        return normalize_columns(
            spark.read.csv(str(path), inferSchema=True, **_DIALECT)
        )
    lines = scan_exports(spark, path, inspect_exports(spark, path))
    return lines.filter(F.isnull("fault")).select(*TRIP_COLUMNS)
