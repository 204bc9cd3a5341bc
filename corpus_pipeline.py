"""Corpus preprocessing: quality filtering, line and document deduplication, mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder, and all but the
last preserve the input columns. Each result is materialized as Parquet in the shared folder, so
losing an executor only triggers recomputation within one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import byte_bpe, mixing
from curbline.llm.documents import unpack_rows, pack_row
from curbline.llm.line_dedup import remove_duplicate_lines
from curbline.llm.queries import BYTE_RANKS_FILE, read_table, resolve_vocabulary_path
from curbline.llm.repetition import evaluate_repetition
from curbline.llm.simhash import drop_near_duplicates
from curbline.storage.workspace import scratch, staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including all null and empty ones."""
    return unpack_rows(evaluate_repetition(_pack_with_id_and_text(docs)).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents that lose every line."""
    deduplicated = remove_duplicate_lines(_pack_with_id_and_text(docs))
    n_removed = F.col("n_exact_lines") + F.col("n_near_lines")
    retained_docs = deduplicated.filter(
        (n_removed == 0) | (n_removed < F.col("n_lines"))
    )
    return unpack_rows(
        retained_docs, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and interleave all sources, treating null as its own source."""
    return mixing.mix_documents(docs, mixing.build_temperature_mixture(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``ids`` and ``n_tokens``; ``round_trip`` flags lossless decoding."""
    encoded = byte_bpe.encode(
        docs, resolve_vocabulary_path(BYTE_RANKS_FILE), with_decoded=True
    )
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("round_trip", round_trip).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus folder. Empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with scratch(spark) as materialize:
        for stage_fn in intermediate_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir))


def _pack_with_id_and_text(docs: DataFrame) -> DataFrame:
    """Select id and text, packing all columns into ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", pack_row())
