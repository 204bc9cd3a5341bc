"""A random-access file format for token ids that training jobs can read without Spark.

File layout (all values are little-endian):

1. the concatenated token ids of all documents, as :mod:`~curbline.llm.pfor` blocks; the final block
   is padded by repeating the last id
2. the index: each block's byte offset, followed by the end offset of the last, as 64-bit integers
3. one ``DOCUMENT_DTYPE`` record per document
4. a ``FOOTER_DTYPE`` record
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curbline.llm import arrays, pfor
from curbline.llm.piece_cache import ID_BYTES, ID_TYPE

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
FOOTER_DTYPE = np.dtype(
    [("index_at", "<i8"), ("n_tokens", "<i8"), ("n_documents", "<i8"), ("magic", "S8")]
)

_INDEX_ENTRY_DTYPE = np.dtype("<i8")
_TOKENS_PER_BATCH = 1 << 19


class TokenFileWriter:
    """Streams documents to ``sink``, keeping only the index and document records in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self.n_tokens = 0
        self.n_documents = 0
        self._sink = sink
        self._percentile = percentile
        self._waiting = np.empty(0, ID_TYPE)
        self._index = []
        self._documents = []

    def append(self, doc_ids: pa.Array, token_ids: list[bytes]) -> None:
        """Append documents, each given as packed token ids."""
        records = np.empty(len(token_ids), DOCUMENT_DTYPE)
        records["doc_id"] = doc_ids.fill_null(0).to_numpy()
        records["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        records["n_tokens"] = [len(packed) // ID_BYTES for packed in token_ids]
        self._documents.append(records.tobytes())
        self.n_documents += len(records)
        self.n_tokens += int(records["n_tokens"].sum())
        self._write_blocks(np.frombuffer(b"".join(token_ids), ID_TYPE))

    def finish(self) -> int:
        """Write the final block, index, document records and footer, and return the size in bytes."""
        self._write_blocks(
            np.repeat(self._waiting[-1:], -self.n_tokens % pfor.BLOCK_SIZE)
        )
        footer = np.array(
            (self._sink.tell(), self.n_tokens, self.n_documents, MAGIC), FOOTER_DTYPE
        )
        index = np.concatenate([*self._index, [self._sink.tell()]]).astype(
            _INDEX_ENTRY_DTYPE
        )
        self._sink.write(
            b"".join([index.tobytes(), *self._documents, footer.tobytes()])
        )
        return self._sink.tell()

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE]
        )
        data, bounds = pfor.pack(full_blocks, self._percentile)
        self._index.append(self._sink.tell() + bounds[:-1])
        self._sink.write(data.tobytes())


class TokenFileReader:
    """Reads a complete token file from ``source``, which must be open and seekable."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or (footer := self._read(FOOTER_DTYPE, footer_offset, 1)[0])["magic"]
            != MAGIC
        ):
            raise ValueError("this is not a finished file of token ids")
        self.n_tokens = int(footer["n_tokens"])
        self._index_at = int(footer["index_at"])
        self._n_documents = int(footer["n_documents"])
        self._documents_at = footer_offset - self._n_documents * DOCUMENT_DTYPE.itemsize

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``start:end``, using the index to read only the blocks needed."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"the file has {self.n_tokens} ids, so none at {start}:{end}"
            )
        start_block = start // pfor.BLOCK_SIZE
        end_block = -(-end // pfor.BLOCK_SIZE)
        entry_offset = self._index_at + start_block * _INDEX_ENTRY_DTYPE.itemsize
        bounds = self._read(
            _INDEX_ENTRY_DTYPE, entry_offset, end_block - start_block + 1
        )
        data = self._read(np.dtype(np.uint8), bounds[0], bounds[-1] - bounds[0])
        return pfor.unpack(data, bounds[:-1] - bounds[0])[start % pfor.BLOCK_SIZE :][
            : end - start
        ]

    def documents(self) -> Iterator[dict[str, np.ndarray | pa.Array]]:
        """Yield batches of ``doc_id``, ``start`` (token offset in the file), ``n_tokens`` and ``ids``."""
        records = self._read(DOCUMENT_DTYPE, self._documents_at, self._n_documents)
        bounds = arrays.lengths_to_bounds(records["n_tokens"])
        for batch_slice in arrays.batch_slices(records["n_tokens"], _TOKENS_PER_BATCH):
            batch_bounds = bounds[batch_slice.start : batch_slice.stop + 1]
            yield {
                "doc_id": pa.array(
                    records["doc_id"][batch_slice].copy(),
                    mask=~records["has_id"][batch_slice],
                ),
                "start": batch_bounds[:-1],
                "n_tokens": np.diff(batch_bounds),
                "ids": arrays.to_binary(
                    self.tokens(batch_bounds[0], batch_bounds[-1]),
                    batch_bounds - batch_bounds[0],
                ),
            }

    def _read(self, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(int(count) * dtype.itemsize, int(offset)), dtype
        )
