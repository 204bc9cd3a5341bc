"""Cache the token ids of text pieces, since most pieces occur many times."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, filterfalse

# Token ids are serialized as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

_ENTRY_OVERHEAD_BYTES = 120


class PieceCache:
    """Caching encoder for texts split into pieces that can be tokenized independently.

    ``encode_pieces`` maps a list of pieces to their token ids and receives only cache misses.
    The cache is cleared after it exceeds ``max_bytes``.
    """

    def __init__(
        self, encode_pieces: Callable[[list], list[bytes]], max_bytes: int = 1 << 27
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._ids = {}
        self._bytes = 0

    def encode(self, texts: Sequence[Sequence[str | bytes]]) -> list[bytes]:
        """Return the token ids of each text, given as a sequence of pieces."""
        self._learn(set(chain.from_iterable(texts)))
        return [b"".join(map(self._ids.__getitem__, pieces)) for pieces in texts]

    def encode_distinct(self, pieces: Sequence[str | bytes]) -> list[bytes]:
        """Return the token ids of each piece in a deduplicated sequence."""
        self._learn(pieces)
        return list(map(self._ids.__getitem__, pieces))

    def _learn(self, pieces: Iterable[str | bytes]) -> None:
        if self._bytes > self._max_bytes:
            self._ids, self._bytes = {}, 0
        misses = list(filterfalse(self._ids.__contains__, pieces))
        new_ids = self._encode_pieces(misses)
        self._ids.update(zip(misses, new_ids, strict=True))
        self._bytes += _ENTRY_OVERHEAD_BYTES * len(misses) + sum(
            map(len, chain(misses, new_ids))
        )
