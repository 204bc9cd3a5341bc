"""Quality rules that reject short or repetitive documents using a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays
from curbline.llm.documents import annotate
from curbline.llm.suffix_array import maximal_repeats
from curbline.llm.tasks import Columns
from curbline.llm.words import SPANS_TYPE, split_words

# Characters that indicate leftover markup or spam.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_chars bigint, longest_repeat bigint, repeat_spans {SPANS_TYPE}"""


@dataclass(frozen=True)
class RepetitionRules:
    """Inclusive thresholds that a document must satisfy. Lengths are in words."""

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_percent: int = 40
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document in one pass, without a shuffle.

    A repeat is a word sequence that occurs at two or more positions in the same text. Occurrences
    may overlap, and the first one is also counted.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words inside repeats of at least ``window_words``.
    - ``repeat_spans``: the union of repeats of at least ``passage_words``. ``covered_chars`` counts
      the code points in its words, and ``covered_fraction`` is their share of ``word_chars``.
    - ``longest_repeat``: length of the longest repeat, in words.
    - ``base_failed``: too few words, or too high a share of them in ``n_repeat_words``.
    - ``kept``: not ``base_failed``, and within the limits on covered fraction and longest repeat.

    A null or empty text scores 0 on all metrics and fails the minimum word count. Rows are
    evaluated independently, regardless of id or text length, so duplicates get the same result.
    """
    with_metrics = annotate(
        docs, partial(_compute_metrics, rules=rules), _METRICS_SCHEMA
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    is_repetitive = (F.col("longest_repeat") > rules.max_repeat_words) | (
        100 * F.col("covered_chars") > rules.max_covered_percent * F.col("word_chars")
    )
    return with_metrics.withColumns(
        {
            "covered_fraction": F.zeroifnull(
                F.try_divide("covered_chars", "word_chars")
            ),
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_repetitive,
        }
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> Columns:
    words = split_words(texts)
    text_indices = arrays.parent_indices(words.bounds)
    # Use disjoint symbols per text so one suffix array covers the batch with no cross-text repeats.
    starts, lengths = maximal_repeats(text_indices * len(words) + words.ids())

    def build_repeat_mask(min_length: int) -> np.ndarray:
        is_long = lengths >= min_length
        return arrays.spans_to_mask(
            starts[is_long], starts[is_long] + lengths[is_long], len(words)
        )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)
    word_lengths = pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
    in_passage = build_repeat_mask(rules.passage_words)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": arrays.sums(word_lengths, words.bounds),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in raw_texts],
        "n_repeat_words": arrays.sums(
            build_repeat_mask(rules.window_words), words.bounds
        ),
        "covered_chars": arrays.sums(word_lengths * in_passage, words.bounds),
        "longest_repeat": longest_repeat,
        "repeat_spans": words.spans(in_passage),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
