"""Directory and marker file utilities that use the session's Hadoop configuration."""

import re
from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"

_TABLE_FILE_PATTERNS = (SUCCESS_MARKER, "_temporary", "__magic*", "part-*")

# Restarts rely on these options, so they override the session configuration.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder`` and return a DataFrame that reads the output.

    An existing table is overwritten, even if incomplete. Any other content raises
    ``FileExistsError``. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    ensure_overwritable(spark, folder, partition_by)
    writer = rows.write.options(**{**(options or {}), **WRITE_OPTIONS}).partitionBy(
        *partition_by
    )
    writer.parquet(folder, mode="overwrite")
    return read_table(spark, folder, rows.schema)


def ensure_overwritable(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise ``FileExistsError`` unless ``folder`` is missing, empty or a table written by Spark.

    ``partition_by`` directories also count as a table, as an interrupted write may leave only those.
    """
    table_patterns = ",".join(
        [*_TABLE_FILE_PATTERNS, *(f"{column}=*" for column in partition_by)]
    )
    has_content = is_file(spark, folder) or contains(spark, folder, "*")
    if has_content and not contains(spark, folder, f"{{{table_patterns}}}"):
        raise FileExistsError(
            f"{folder} is not a plain table, so it is not overwritten"
        )


def read_table(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory with an explicit schema, which also works for empty tables."""
    return spark.read.schema(schema).parquet(folder)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed :func:`write_table`."""
    return is_file(spark, join_path(folder, SUCCESS_MARKER))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern; empty if ``folder`` is missing."""
    matches = _glob(spark, folder, pattern)
    if len(matches) == 0:
        return []
    # Concatenate in the JVM, because fetching paths individually over Py4J takes a millisecond each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")


def contains(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches a glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a marker file containing one short line of text."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text written by :func:`write_marker`, or None if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return file_system.globStatus(hadoop_path) or ()
