"""Feature hashing of words to embedding table rows, with no vocabulary to learn or store.

Each word maps to two whole-word rows, so a single hash collision cannot make two words identical,
and to one row per prefix length. The prefix rows let the model generalize from a stem of any length
to unseen inflections.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

STEM_LENGTHS = range(3, 11)
ROWS_PER_WORD = 2 + len(STEM_LENGTHS)

_WORD_PATTERN = re.compile(r"\w+")
# The standard Fibonacci hashing multiplier: the odd number nearest to 2**64 / golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedTexts:
    """The word ids of each text (``words``) and the embedding indices of each word id (``rows``).

    Word id 0 and row 0 are reserved for padding.
    """

    words: list[np.ndarray]
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.words)

    def take(self, indices: Iterable[int]) -> Self:
        """Return the texts at the given indices."""
        return replace(self, words=[self.words[index] for index in indices])


def hash_words(texts: pa.Array | pa.ChunkedArray, n_buckets: int) -> HashedTexts:
    """Lower-case and tokenize whole texts, hashing each word into a table of ``n_buckets`` rows."""
    word_to_id = defaultdict(count(1).__next__)
    tokenized_texts = (_WORD_PATTERN.findall(text.as_py().lower()) for text in texts)
    word_ids = [
        np.fromiter(map(word_to_id.__getitem__, words), np.int32, len(words))
        for words in tokenized_texts
    ]
    embedding_rows = np.zeros((len(word_to_id) + 1, ROWS_PER_WORD), np.int32)
    for column, hashes in enumerate(_hash_vocabulary(list(word_to_id))):
        embedding_rows[1:, column] = 1 + hashes % (n_buckets - 1)
    return HashedTexts(word_ids, embedding_rows)


def _hash_vocabulary(vocabulary: list[str]) -> Iterable[np.ndarray]:
    """Yield two whole-word hashes per word, then an incremental prefix hash per stem length."""
    word_hashes = np.fromiter(
        (xxh3_64_intdigest(word.encode()) for word in vocabulary), np.uint64
    )
    yield from (word_hashes, word_hashes >> 32)
    max_length = STEM_LENGTHS[-1]
    code_points = (
        np.array(vocabulary, f"<U{max_length}").view("<u4").reshape(-1, max_length)
    )
    prefix_hashes = np.ones(len(vocabulary), np.uint64)
    for length, next_code_points in enumerate(code_points.T, start=1):
        prefix_hashes = (prefix_hashes + next_code_points) * _HASH_MULTIPLIER
        prefix_hashes ^= prefix_hashes >> 32
        if length in STEM_LENGTHS:
            yield prefix_hashes
