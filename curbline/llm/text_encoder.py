"""Encode whole texts as token ids using a Hugging Face ``tokenizers`` definition."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from curbline.llm import arrays
from curbline.llm.piece_cache import ID_BYTES, ID_TYPE, PieceCache
from curbline.llm.words import split_words

# Sentinel placed between words so that many can be encoded in one call.
_SEPARATOR = "\x01"
_WORDS_PER_BATCH = 512


class TextEncoder:
    """Encodes texts without special tokens, padding or truncation.

    If the tokenizer drops whitespace and splits punctuation from letters, a text's ids are the
    concatenated ids of its words. ``by_word`` uses this to encode each distinct word only once, with
    or without a trailing comma or full stop, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if by_word:
            self._prepare_for_words()

    def _prepare_for_words(self) -> None:
        probe = " It's  two,\ttoo.\r\n\n12 é\x0b. "
        pieces = split_words(
            _separate_punctuation(pa.array([probe]))
        ).values.to_pylist()
        if self._ids(probe) != b"".join(self._ids(piece.decode()) for piece in pieces):
            raise ValueError(
                "by_word needs a tokenizer that drops white space and parts off stops"
            )
        self._cache = PieceCache(self._encode_words)
        # The model sees each word only once, so its internal cache would only add overhead.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        # Lowercase ASCII words skip normalisation and pre-tokenization if neither affects them.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(" ")
        letters = f"{string.ascii_lowercase} the"
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if self._ids(letters, self._bare) != self._ids(letters) or any(
            map(str.isalpha, added_tokens)
        ):
            self._bare = self._tokenizer
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as packed bytes."""
        if self._cache is None:
            return [self._ids(text) for text in texts.to_pylist()]
        words = split_words(_separate_punctuation(texts))
        dict_encoded = words.values.dictionary_encode()
        ids = self._cache.encode_distinct(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, bounds = arrays.to_bytes(
            pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return arrays.to_binary(data, bounds[words.bounds]).to_pylist()

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> bytes:
        tokenizer = tokenizer or self._tokenizer
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ascii_lower, other_alpha, non_alpha = [], [], []
        decoded = np.array(list(map(bytes.decode, words)), object)
        for index, word in enumerate(decoded):
            if word.isalpha():
                (
                    ascii_lower if word.isascii() and word.islower() else other_alpha
                ).append(index)
            else:
                non_alpha.append(index)
        ids = np.empty(len(words), object)
        for indices in (ascii_lower, other_alpha, non_alpha):
            encode = self._by_separator if indices is non_alpha else self._by_word_ends
            for start in range(0, len(indices), _WORDS_PER_BATCH):
                batch = indices[start : start + _WORDS_PER_BATCH]
                ids[batch] = np.array(encode(decoded[batch].tolist()), object)
        return ids.tolist()

    def _by_word_ends(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words, splitting on end-of-word tokens or falling back to a separator."""
        joined = " ".join(words)
        packed = self._ids(
            joined, self._bare if joined.isascii() and joined.islower() else None
        )
        ends = ID_BYTES * (
            1 + np.flatnonzero(self._ends_word[np.frombuffer(packed, ID_TYPE)])
        )
        if len(ends) != len(words):
            return self._by_separator(words)
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _by_separator(self, words: list[str]) -> list[bytes]:
        separator_ids = np.frombuffer(self._ids(_SEPARATOR), ID_TYPE)
        packed = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        ends = ID_BYTES * np.flatnonzero(
            np.isin(np.frombuffer(packed, ID_TYPE), separator_ids)
        )
        if len(separator_ids) != 1 or len(ends) != len(words):
            # The separator is ambiguous here, so encode each word individually.
            return [self._ids(word) for word in words]
        bounds = pairwise([-ID_BYTES, *ends.tolist()])
        return [packed[prev_end + ID_BYTES : end] for prev_end, end in bounds]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each comma or full stop that follows a lowercase ASCII letter."""
    data, bounds = arrays.to_bytes(texts)
    positions = 1 + np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    return arrays.to_binary(
        np.insert(data, positions, ord(" ")), bounds + positions.searchsorted(bounds)
    )
