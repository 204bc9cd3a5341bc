"""Toxicity scoring with a convolutional classifier, and flagging with per-language thresholds.

Labels are a DataFrame of ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored,
and a document that is labelled more than once is toxic if any of its labels is positive.
"""

from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm import text_cnn
from curbline.llm.documents import annotate, text, unpack_rows, pack_row
from curbline.llm.tasks import Columns, cache_per_worker
from curbline.llm.text_cnn import CnnSettings, TextCnn
from curbline.llm.word_hashing import hash_words
from curbline.operators.joins import skew_aware_join
from curbline.operators.rows import first_per_key
from curbline.storage.workspace import scratch, staged

DEFAULT_THRESHOLD = 0.7

_SCORE_BINS = 100


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    max_texts: int = 20_000,
    max_bytes: int = 32_000_000,
) -> TextCnn:
    """Train the classifier on a labelled sample capped at ``max_texts`` texts and ``max_bytes``.

    Sampling uses a seeded hash of the id, so it does not depend on partitioning. The sample holds
    one whole text per id; texts that exceed the remaining byte budget are skipped. Unless both
    classes are present, the model gives every text the same score.
    """
    spark = docs.sparkSession
    sample_order = [F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id"]
    sampled_labels = _deduplicate_labels(labels).orderBy(*sample_order).limit(max_texts)
    labelled_docs = docs.select("doc_id", text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch(spark) as stage:
        labelled_docs = stage(first_per_key(labelled_docs, ["doc_id"], "text"))
        doc_sizes = (
            labelled_docs.select("doc_id", F.octet_length("text"))
            .orderBy(*sample_order)
            .limit(max_texts)
        )
        selected_ids = spark.createDataFrame(
            _take_within_budget(doc_sizes.collect(), max_bytes)
        )
        sample = (
            labelled_docs.join(F.broadcast(selected_ids), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
    hashed_texts = hash_words(sample["text"], settings.buckets)
    return text_cnn.train(hashed_texts, sample["toxic"].to_numpy(), settings)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, in a single pass without a shuffle.

    The score depends only on the text, and long texts are not truncated. A null or empty text
    scores like one with no informative words.
    """
    get_model = cache_per_worker(docs.sparkSession, TextCnn, *astuple(model))

    def score_batch(texts: pa.Array) -> Columns:
        return {
            "score": get_model().score(hash_words(texts, len(get_model().embeddings)))
        }

    return annotate(docs, score_batch, "score double")


def calibrate_thresholds(
    scored_docs: DataFrame, labels: DataFrame, min_toxic: int = 20
) -> DataFrame:
    """Find the ``threshold`` that maximizes ``f1`` over all labelled rows of each ``lang``.

    Model confidence varies by language because the amount of training data does. Ties go to the
    highest threshold, which is placed midway between the scores on either side. A null language,
    or one with fewer than ``min_toxic`` toxic rows, gets no threshold.
    """
    language_window = Window.partitionBy("lang")
    descending_window = language_window.orderBy(F.desc("bin"))
    total_toxic = F.sum("toxic").over(language_window)
    predicted_positives = F.sum("rows").over(descending_window)
    true_positives = F.sum("toxic").over(descending_window)
    gap_start = F.lead("bin", default=-1).over(descending_window) + 1
    candidate_thresholds = (
        scored_docs.select(
            "doc_id", "lang", F.floor(F.col("score") * _SCORE_BINS).alias("bin")
        )
        .dropna()
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "bin")
        .agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic"))
        .select(
            "lang",
            ((gap_start + F.col("bin")) / (2 * _SCORE_BINS)).alias("threshold"),
            (2 * true_positives / (predicted_positives + total_toxic)).alias("f1"),
            total_toxic.alias("n_toxic"),
        )
        .filter(F.col("n_toxic") >= min_toxic)
    )
    return staged(
        first_per_key(candidate_thresholds, ["lang"], F.desc("f1"), F.desc("threshold"))
    )


def flag_toxic(
    scored_docs: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the per-language ``threshold`` (or ``default``) and ``flagged`` (score >= threshold)."""
    rows = scored_docs.select("lang", pack_row())
    rows = skew_aware_join(
        rows, thresholds.select("lang", "threshold"), ["lang"], "left"
    )
    threshold = F.coalesce("threshold", F.lit(default))
    return unpack_rows(
        rows, threshold=threshold, flagged=F.col("row.score") >= threshold
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def _take_within_budget(
    doc_sizes: list[tuple[int, int]], remaining_bytes: int
) -> pa.Table:
    selected_ids = []
    for doc_id, size in doc_sizes:
        if size <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= size
    return pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
