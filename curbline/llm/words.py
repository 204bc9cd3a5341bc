"""Whitespace tokenization and word spans for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Word indices are zero-based within each text, and the end of a span is exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch, with the ``bounds`` of each text and the byte ``offsets`` of
    each word in the concatenated texts."""

    values: pa.Array
    bounds: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids, one id per distinct word."""
        return self.values.dictionary_encode().indices.to_numpy()

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each range of words into a string, separated by single spaces."""
        selected_words = self.values.take(arrays.concat_ranges(starts, lengths))
        word_lists = arrays.to_lists(
            selected_words.cast(pa.string()), arrays.lengths_to_bounds(lengths)
        )
        return pc.binary_join(word_lists, " ")

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's spans of consecutive words for which ``mask`` is true."""
        starts, ends = arrays.find_true_runs(mask, self.bounds)
        span_bounds = np.searchsorted(starts, self.bounds)
        text_starts = self.bounds[arrays.parent_indices(span_bounds)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return arrays.to_lists(spans, span_bounds)


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
    data, text_bounds = arrays.to_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = arrays.find_true_runs(in_word, text_bounds)
    values = arrays.to_binary(data[in_word], arrays.lengths_to_bounds(ends - starts))
    return Words(values, np.searchsorted(starts, text_bounds), starts)
