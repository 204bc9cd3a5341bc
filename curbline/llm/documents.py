"""Helpers for reading document text, building document keys and adding result columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm.tasks import BatchFunction, apply_in_batches


def text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> Column:
    """Build a join and sort key for documents that tolerates null or duplicate ids.

    Rows share a key only if they have the same id and text.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("document")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and the packed ``row`` struct."""
    return docs.select(document_key(), pack_row())


def unpack_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those in ``results``."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def annotate(docs: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from each document's text."""
    return annotate_packed(docs.select(pack_row()), batch_fn, schema, text("row.text"))


def annotate_packed(
    rows: DataFrame, batch_fn: BatchFunction, schema: str, *inputs: Column
) -> DataFrame:
    """Unpack ``row`` and add the columns ``batch_fn`` computes. Only ``inputs`` leave the JVM."""
    result_schema = StructType.fromDDL(schema)
    # The generator blocks predicate pushdown, so a downstream filter cannot re-evaluate the UDF.
    result = F.explode(
        F.array(apply_in_batches(batch_fn, result_schema, *inputs))
    ).alias("found")
    columns = {name: F.col("found")[name] for name in result_schema.names}
    return unpack_rows(rows.select("row", result), **columns)
