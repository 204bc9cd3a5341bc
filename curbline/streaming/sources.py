"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from curbline.functions.times import parse_iso_time
from curbline.operators.cleaning import parse_timestamps
from curbline.schema import FEED_SCHEMA
from curbline.storage.files import escape_glob, is_file

# Caps the micro-batch size so that a large backlog is processed and committed incrementally.
BATCH_BYTES_PER_CORE = 512 * 1024**2


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from a Parquet file or a directory of incoming Parquet files."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_resolve_stream_path(spark, path))
    )


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed records with parsed timestamps."""
    return parse_timestamps(
        stream_table(spark, path, FEED_SCHEMA, files_per_batch), parse_iso_time
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of incoming text files with its ``file_name``."""
    lines_df = _build_stream_reader(spark, files_per_batch).text(
        _resolve_stream_path(spark, path)
    )
    return lines_df.select("_metadata.file_name", F.col("value").alias("line"))


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        n_cores = spark.sparkContext.defaultParallelism
        return reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as file sources accept only directories and globs."""
    path = str(path)
    return f"{escape_glob(path[:-1])}[{path[-1]}]" if is_file(spark, path) else path
