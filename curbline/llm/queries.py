"""Corpus operators with standard settings, exposed as functions of ``(spark, data_dir)``.

A corpus directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``.
Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable. Most
queries return hashes instead of texts and token ids so that runs can be compared.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import byte_bpe, mixing, token_store, top_k, toxicity
from curbline.llm.line_dedup import remove_duplicate_lines
from curbline.llm.repetition import evaluate_repetition
from curbline.llm.simhash import near_duplicate_groups
from curbline.llm.substring_dedup import remove_repeated_passages
from curbline.llm.words import SPACE_PATTERN, WORD_PATTERN
from curbline.storage.files import join_path
from curbline.storage.workspace import staged, new_work_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

_WORDS_CTE = f"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents
)"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and read back document offsets and checksums."""
    store_dir = new_work_folder(spark, "tokens")
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER_FILE)
    docs = _read_texts(spark, data_dir)
    token_store.write_token_store(
        docs, store_dir, tokenizer_path, end_id=2, by_word=True
    )
    stored = token_store.read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "covered_fraction", "longest_repeat"),
    )


BASE_MEASURES_SQL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS run
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM windows) GROUP BY doc_id
),
lined AS (
    SELECT *,
        [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '{WORD_PATTERN}')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '{SPACE_PATTERN}', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels; score and flag every document."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_classifier(docs, labels)
    scored = staged(toxicity.score_toxicity(docs, model).drop("text"))
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        *("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")),
        *("lang", "threshold", "flagged"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, excluding itself."""
    vector = top_k.quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both results."""
    encoded = byte_bpe.encode(
        _read_texts(spark, data_dir),
        resolve_vocabulary_path(BYTE_RANKS_FILE),
        with_decoded=True,
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or within an edit distance of two."""
    return remove_duplicate_lines(_read_texts(spark, data_dir), max_edits=2)


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents into a training run, using temperature sampling to balance sources."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.schedule_documents(docs, mixing.build_temperature_mixture(docs))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once and hash the remaining words."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir), window_words=35)
    words = F.trim(F.regexp_replace("text", SPACE_PATTERN, " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE},
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS run, count(*) OVER ahead = 35 AS whole
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, whole AND count(*) OVER (PARTITION BY run) > 1 AS recurs FROM windows),
marked AS (
    SELECT doc_id, place, word,
        bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
