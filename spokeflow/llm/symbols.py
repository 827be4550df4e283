"""Integer encodings of text, so that the same search can run at byte or word granularity."""

import numpy as np
import pyarrow as pa
import xxhash

from spokeflow.llm.arrays import to_binary_array, byte_view, lengths_to_offsets

_WORD_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))


class ByteSequence:
    """Texts as concatenated bytes in ``data``, with each text's start position in ``offsets``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = byte_view(texts)

    def portable(self) -> np.ndarray:
        """Return the data in an encoding that is consistent across tasks."""
        return self.data

    def byte_spans(
        self, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict:
        """Convert spans of ``data`` to ``start`` and ``end`` byte offsets within each row's text."""
        bases = self.offsets[row_idx]
        return {
            "start": (starts - bases).astype(np.int32),
            "end": (ends - bases).astype(np.int32),
        }


class WordSequence:
    """Like :class:`ByteSequence`, but dictionary-encoded with one id per distinct word.

    Words are delimited by ASCII whitespace. Spans are aligned to word boundaries.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self._bytes = raw = ByteSequence(texts)
        in_word = np.frombuffer(raw.data.tobytes().translate(_WORD_BYTE_MASK), bool)
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[raw.offsets] = True
        self._starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self._ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        words = to_binary_array(
            raw.data[in_word], lengths_to_offsets(self._ends - self._starts)
        )
        self._words = words.dictionary_encode()
        self.data = self._words.indices.to_numpy().view(np.uint32)
        self.offsets = np.searchsorted(self._starts, raw.offsets)

    def portable(self) -> np.ndarray:
        vocabulary = self._words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64).take(
            self.data
        )

    def byte_spans(
        self, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict:
        return self._bytes.byte_spans(
            row_idx, self._starts[starts], self._ends[ends - 1]
        )


Unit = type[ByteSequence] | type[WordSequence]
