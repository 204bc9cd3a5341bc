"""Verify repeated phrases in one shard of text stretches and locate them with Aho-Corasick.

Both steps compare exact words, so hash collisions cannot cause text to be removed.
"""

import math
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from curbline.llm import arrays
from curbline.llm.words import Words, split_words


def find_repeated_phrases(
    texts: pa.Array, counts: np.ndarray, window_words: int
) -> pa.Array:
    """Return the maximal phrases in ``texts`` whose windows all occur at least twice.

    Text ``i`` represents ``counts[i]`` occurrences and must have at least ``window_words`` words.
    """
    words = split_words(texts)
    n_windows = np.diff(words.bounds) - window_words + 1
    starts = arrays.concat_ranges(words.bounds[:-1], n_windows)
    windows = sliding_window_view(words.ids(), window_words)[starts].ravel()
    window_bytes = arrays.to_binary(windows, np.arange(len(starts) + 1) * window_words)
    window_ids = window_bytes.dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(window_ids, np.repeat(counts, n_windows))[window_ids] > 1
    run_starts, run_ends = arrays.find_true_runs(
        is_repeated, arrays.lengths_to_bounds(n_windows)
    )
    return words.joined(
        starts[run_starts], run_ends - run_starts + window_words - 1
    ).unique()


def locate_phrases(
    phrases: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and start and end word offsets of each span covered by phrase matches.

    Duplicate texts are scanned once and share the resulting spans.
    """
    encoded = texts.dictionary_encode()
    text_indices, starts, ends = _scan(phrases, encoded.dictionary)
    n_spans = np.bincount(text_indices, minlength=len(encoded.dictionary))
    codes = encoded.indices.to_numpy()
    spans = arrays.concat_ranges(
        arrays.lengths_to_bounds(n_spans)[codes], n_spans[codes]
    )
    return np.repeat(np.arange(len(texts)), n_spans[codes]), starts[spans], ends[spans]


def _scan(
    phrases: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(pa.concat_arrays([texts, phrases]))
    encoded = _encode_words_as_symbols(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in encoded[len(texts) :]:
        automaton.add_word(phrase)
    automaton.make_automaton()

    matches = [
        list(automaton.iter(text)) if len(phrases) else []
        for text in encoded[: len(texts)]
    ]
    last_index, length = (
        np.array(list(chain.from_iterable(matches)), np.int64).reshape(-1, 2).T
    )
    ends = (
        np.repeat(words.bounds[: len(texts)], list(map(len, matches)))
        + (last_index + 1) // 2
    )
    covered = arrays.spans_to_mask(ends - length // 2, ends, len(words))
    starts, ends = arrays.find_true_runs(covered, words.bounds)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return (
        text_indices,
        starts - words.bounds[text_indices],
        ends - words.bounds[text_indices],
    )


def _encode_words_as_symbols(words: Words) -> list[str]:
    """Encode each word as two symbols from disjoint alphabets so matches stay word-aligned.

    The automaton is a third the size of a character-level one, with few edges to search per node.
    """
    ids = words.ids()
    base = math.isqrt(int(ids.max(initial=0))) + 1
    symbols = np.stack([1 + ids // base, 1 + base + ids % base], axis=1).astype("<u4")
    symbol_text = symbols.tobytes().decode("utf-32-le")
    return [
        symbol_text[2 * start : 2 * end]
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
