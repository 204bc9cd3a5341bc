"""Byte-level BPE pre-tokenization of whole texts or overlapping chunks."""

import re
import sys
from collections.abc import Iterable

import numpy as np
import tiktoken

# The split pattern used to train GPT-2 vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A match of that pattern depends on at most this many characters after it, and on none before it.
LOOKAHEAD = 2

_ASCII_SPLIT = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""",
    re.ASCII,
)
# One ASCII placeholder per character class. None appears as a literal in the pattern.
_CHAR_CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}
_DEFAULT_PLACEHOLDER = "!"


class Pretokenizer:
    """Finds ``SPLIT_PATTERN`` match boundaries as code point offsets.

    Regex engines use different Unicode versions, so character classes come from tiktoken itself.
    Before matching, each non-ASCII character is replaced with the ASCII placeholder for its class.
    """

    def __init__(self) -> None:
        code_points = np.r_[128:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
        non_ascii = code_points.tobytes().decode("utf-32-le")
        ranks = {bytes([value]): value for value in range(256)}
        self._outline_of = np.full(
            sys.maxunicode + 1, ord(_DEFAULT_PLACEHOLDER), np.uint8
        )
        self._outline_of[:128] = np.arange(128)
        for pattern, placeholder in _CHAR_CLASS_PLACEHOLDERS.items():
            matcher = tiktoken.Encoding(
                "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            class_chars = bytes(matcher.encode_ordinary(non_ascii)).decode()
            self._outline_of[_code_points(class_chars)] = ord(placeholder)

    def scan(self, text: str) -> np.ndarray:
        """Return all pre-token boundaries of a text or chunk, including 0 and its length."""
        pieces = _ASCII_SPLIT.findall(self._outline(text))
        return np.cumsum([0, *map(len, pieces)])

    def stitch(self, text: str, chunk_boundaries: Iterable[np.ndarray]) -> np.ndarray:
        """Merge per-chunk boundaries, given in chunk order as offsets into ``text``.

        A chunk may start inside a pre-token, so its boundaries are only reliable from one that it
        shares with the merged result. If the overlap has no shared boundary, such as inside a very
        long pre-token, the text is rescanned until one is found.
        """
        ascii_text = self._outline(text)
        merged, offset = [[0]], 0
        for boundaries in chunk_boundaries:
            if boundaries[-1] < len(text):
                boundaries = boundaries[boundaries <= boundaries[-1] - LOOKAHEAD]
            while offset < boundaries.max(initial=0):
                if offset in boundaries:
                    merged.append(boundaries[boundaries > offset])
                else:
                    merged.append([_ASCII_SPLIT.match(ascii_text, offset).end()])
                offset = merged[-1][-1]
        return np.concatenate(merged)

    def _outline(self, text: str) -> str:
        return (
            text
            if text.isascii()
            else self._outline_of[_code_points(text)].tobytes().decode()
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
