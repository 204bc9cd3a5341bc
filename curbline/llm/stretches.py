"""Segment texts by minimizer so that identical word windows can be grouped by key.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of its word n-grams. It
depends only on the window, so identical windows have the same anchor. Consecutive windows usually
share an anchor, and such a run is called a stretch. Windows within a stretch are distinct because
each has the anchor at a different offset. A window can therefore repeat only if its anchor occurs
in at least two stretches.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from curbline.llm import arrays
from curbline.llm.words import Words

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_stretches(
    words: Words, window_words: int, anchor_words: int
) -> dict[str, np.ndarray]:
    """Return each stretch's ``text`` index, ``start``, ``n_windows``, ``anchor`` and ``variant``.

    ``variant`` is a short content hash used to estimate the distinct stretch count per anchor.
    """
    n_windows = np.maximum(np.diff(words.bounds) - window_words + 1, 0)
    window_starts = arrays.concat_ranges(words.bounds[:-1], n_windows)
    ngram_hashes = _rolling_hashes(words, anchor_words)
    ngrams_per_window = window_words - anchor_words + 1
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]

    is_continuation = np.zeros(len(window_starts), bool)
    same_anchor = (anchors[1:] == anchors[:-1]) & (
        ngram_hashes[window_starts[:-1]] != anchors[:-1]
    )
    is_continuation[1:] = same_anchor & (np.diff(window_starts) == 1)
    first_window = np.flatnonzero(~is_continuation)
    starts = window_starts[first_window]
    lengths = np.diff(first_window, append=len(window_starts))
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(ngram_hashes >> 32)]
    )
    return {
        "text": text_indices,
        "start": starts - words.bounds[text_indices],
        "n_windows": lengths,
        "anchor": anchors[first_window].view(np.int64),
        "variant": (
            prefix_sums[starts + lengths + ngrams_per_window - 1] - prefix_sums[starts]
        ).astype(np.int16),
    }


def _rolling_hashes(words: Words, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram at every position, ignoring text boundaries."""
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
