"""Batch text encoding with a ``tokenizers`` file, tokenizing each distinct word only once.

GPT-2 and CLIP style pre-tokenizers always split before the last space or line feed that precedes a
visible character, and between an ASCII letter and a punctuation mark. The *words* between these
boundaries have the same token ids in isolation as in context, so their ids can be cached.
"""

import os
from array import array
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokeflow.llm.arrays import to_binary_array, byte_view
from spokeflow.runtime.files import HadoopFiles

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Size limits for each worker's word cache.
KEPT_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 40

_WORDS_PER_CALL = 2048
_BREAK_BEFORE, _BREAK_BETWEEN = 1, 2

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_PROBE_TEXT = "It's one,  Two.\n\nThree!\n 1234 é (x); y?\t z "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path under ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def broadcast_tokenizer(spark: SparkSession, location: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors for use with :func:`get_encoder`."""
    definition = HadoopFiles(spark).read_text(location)
    encoder = WordEncoder(definition)
    ids, _ = encoder.encode(*byte_view(pa.array([_PROBE_TEXT])))
    if (
        ids.tolist()
        != encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"the tokenizer {location} does not encode words independently"
        )
    return spark.sparkContext.broadcast({"definition": definition})


def get_encoder(broadcast: Broadcast) -> "WordEncoder":
    """Return this worker's encoder. It has the broadcast's lifetime, so tasks share its cache."""
    if "encoder" not in broadcast.value:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        broadcast.value["encoder"] = WordEncoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


class WordEncoder:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

        # Whitespace before a special token is split as if the text ended there.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        ambiguous_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
        left = np.zeros(256, np.uint8)
        right = np.zeros(256, np.uint8)
        left[list(b" \n")] = right[ord("!") :] = _BREAK_BEFORE
        right[ambiguous_bytes] = 0
        left[ord("A") : ord("Z") + 1] = left[ord("a") : ord("z") + 1] = _BREAK_BETWEEN
        right[list(b".,!?;:")] |= _BREAK_BETWEEN
        self._classes = left.tobytes(), right.tobytes()
        self._ends_word = self._word_ends()

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each word, followed by the end offset of the last word."""
        raw = data.tobytes()
        left, right = (
            np.frombuffer(raw.translate(table), np.uint8) for table in self._classes
        )
        # One entry per byte boundary, determined by the bytes on either side.
        breaks = np.zeros(len(data) + 1, np.uint8)
        breaks[1:-1] = left[:-1] & right[1:]
        breaks[offsets] = _BREAK_BETWEEN
        is_start = breaks == _BREAK_BETWEEN
        is_start[:-1] |= breaks[1:] == _BREAK_BEFORE
        return np.flatnonzero(is_start)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and each text's offset into them."""
        starts = self.word_offsets(data, offsets)
        words = to_binary_array(data, starts).dictionary_encode()
        ids_per_word = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = byte_view(
            pa.array(ids_per_word, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(starts, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, words))
        misses = [index for index, ids in enumerate(results) if ids is None]
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        while cache and len(cache) + min(len(misses), KEPT_WORDS // 8) > KEPT_WORDS:
            cache.popitem()
        for start in range(0, len(misses), _WORDS_PER_CALL):
            indices = misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._new_ids([words[i].decode() for i in indices])
            ):
                results[index] = ids
                if (
                    len(words[index]) <= MAX_CACHED_WORD_BYTES
                    and len(cache) < KEPT_WORDS
                ):
                    cache[words[index]] = ids
        return results

    def _word_ends(self) -> np.ndarray | None:
        """Return an end-of-word mask by id, if the vocabulary marks word ends and ignores whitespace."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix or len(set(self._ids_apart(["one", " one", "\none"]))) > 1:
            return None
        vocabulary = self.tokenizer.get_vocab()
        is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        is_end[list(self.tokenizer.get_added_tokens_decoder())] = True
        return is_end

    def _new_ids(self, words: list[str]) -> list[bytes]:
        """Encode uncached words. Per-text overhead costs as much as a word, so join alphabetic words."""
        if self._ends_word is None:
            return self._ids_apart(words)
        is_alpha = [word.lstrip(" \n").lower().isalpha() for word in words]
        alpha_ids = iter(self._ids_together(list(compress(words, is_alpha))))
        other_ids = iter(self._ids_apart(list(compress(words, map(not_, is_alpha)))))
        return [next(alpha_ids if flag else other_ids) for flag in is_alpha]

    def _ids_together(self, words: list[str]) -> list[bytes]:
        ids = np.frombuffer(self._ids_apart([" ".join(words)])[0], ID_TYPE)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        # Every word has an end-of-word token, so any extra means the tokenizer split a word.
        if len(ends) != len(words):
            return self._ids_apart(words)
        return (
            to_binary_array(ids, np.append(0, ends))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _ids_apart(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]
