"""Conversion between text files and line archives, which are tables with one row per line.

An input directory holds either plain files or large files split into parts, with each file's parts
under a ``file_name=<name>`` partition. :func:`restore_files` and :func:`restore_csv_files`
write that layout from a line archive.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curbline.operators.joins import skew_aware_join
from curbline.storage.files import contains
from curbline.storage.workspace import checkpoint, staged

LINES_PER_PART = 500_000

_LINE_SCHEMA = StructType([StructField("line", StringType())])


def scan_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read all files in ``folder`` and tag each row with its source ``file_name``.

    ``file_path`` is the physical file, and ``block`` is the byte offset of the input split.
    """
    is_partitioned = contains(spark, folder, "file_name=*")
    read_schema = (
        StructType([*schema, StructField("file_name", StringType())])
        if is_partitioned
        else schema
    )
    df = spark.read.load(str(folder), file_format, read_schema, **options)
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    # Spark reads an empty partition value as null.
    file_name = F.coalesce("file_name", F.lit("")) if is_partitioned else decoded_name
    return df.select(
        file_name.alias("file_name"),
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        *schema.names,
    )


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files with :func:`scan_files`, returning one raw ``line`` per row."""
    return scan_files(spark, folder, "text", _LINE_SCHEMA)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` as a line archive: ``file_name``, ``line_no``, ``line``.

    ``file_name`` is the full path. Large files are still read in splits: a line's number is its
    position within its split plus the line count of the preceding splits.
    """
    raw_lines = scan_lines(spark, folder).select(
        "file_path", "block", F.monotonically_increasing_id().alias("position"), "line"
    )
    lines = staged(raw_lines)
    running_window = Window.partitionBy("file_path").orderBy("block")
    split_offsets = checkpoint(
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            "file_path",
            "block",
            (F.sum("lines").over(running_window) - F.col("last")).alias("shift"),
        )
    )
    return skew_aware_join(lines, split_offsets, ["file_path", "block"]).select(
        F.col("file_path").alias("file_name"),
        (F.col("position") + F.col("shift")).alias("line_no"),
        "line",
    )


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines to text files in a new directory, without preserving line order."""
    lines.select("file_name", "line").write.partitionBy("file_name").text(folder)


def restore_csv_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived CSV lines to files in a new directory.

    Large files are split into parts to parallelize the write, and each part repeats the
    header. A file whose header is missing from the archive gets an empty one.
    """
    line_no = F.col("line_no")
    lines_with_part = lines.withColumn("part", F.floor((line_no - 1) / lines_per_part))
    parts = lines_with_part.filter(line_no >= 1).select("file_name", "part").distinct()
    headers = (
        parts.join(
            lines.filter(line_no == 1).select("file_name", "line"), "file_name", "left"
        )
        .fillna({"line": ""})
        .withColumn("line_no", F.lit(1))
    )
    (
        lines_with_part.filter(line_no > 1)
        .select(headers.columns)
        .union(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )
