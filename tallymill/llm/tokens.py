"""Tokenize text with a pretrained vocabulary into binary columns of little-endian uint32 token ids."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallymill.llm.arrays import (
    ArrowColumn,
    slice_batches,
    lengths_to_offsets,
    pack_ragged,
    concat_ranges,
    strings,
    unpack_ragged,
)
from tallymill.llm.runtime import make_importable
from tallymill.llm.tables import select_texts
from tallymill.llm.words import Words, byte_class

ID_TYPE = np.dtype("<u4")

CACHE_SLOT_BITS = 21
CACHE_IDS = 8 << 20

# The tokenizer uses about 150 bytes of memory per token, so keep batches small.
_TEXTS_AT_ONCE = 256
_NOT_BLANK = byte_class(rb"[^ \t\r\n]")
_LETTER = byte_class(rb"[A-Za-z]")
# Rare single-token delimiter appended to each word when several are encoded as one string.
_DIVIDER = "`"


def _encode(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for batch in batched(texts, _TEXTS_AT_ONCE)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return np.fromiter(chain.from_iterable(ids), ID_TYPE, offsets[-1]), offsets


def _is_split_invariant(tokenizer: Tokenizer, text: str, parts: Sequence[str]) -> bool:
    return np.array_equal(_encode(tokenizer, [text])[0], _encode(tokenizer, parts)[0])


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether a text encodes to the same ids as its individual words, regardless of whitespace."""
    sample_text = " It's\ta  probe,\r\nof 12 3 blanks. \n"
    return _is_split_invariant(tokenizer, sample_text, sample_text.split())


def _find_separable_punctuation(tokenizer: Tokenizer) -> bytes:
    """Return a byte class of the punctuation that the tokenizer never merges with preceding letters."""
    reserved = {
        "'",
        *"".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ),
    }
    separable_bytes = {
        ord(char)
        for char in set(punctuation) - reserved
        if _is_split_invariant(
            tokenizer, f"probe{char}s{char}", ["probe", f"{char}s", char]
        )
    }
    return bytes(byte in separable_bytes for byte in range(256))


class _WordCache:
    """Per-process cache mapping words to token ids, using about 80 MB.

    A few words make up most of any text, so caching them is many times faster than re-encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.marks = _find_separable_punctuation(tokenizer)
        self.divider = _encode(tokenizer, [_DIVIDER])[0]
        entry_dtype = [
            ("hash", np.uint64),
            ("head", np.uint64),
            ("start", np.int32),
            ("length", np.int32),
        ]
        self.entries = np.zeros(1 << CACHE_SLOT_BITS, entry_dtype)
        self.ids = np.empty(CACHE_IDS, ID_TYPE)
        self.used = 0

    def _words(self, texts: ArrowColumn) -> Words:
        """Split texts into words, separating punctuation so "word", "word," and "word." share a cache entry."""
        data, offsets = unpack_ragged(texts, np.uint8)
        is_letter, is_punctuation = (
            np.frombuffer(data.tobytes().translate(t), bool)
            for t in (_LETTER, self.marks)
        )
        splits = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
        return Words(
            pack_ragged(
                np.insert(data, splits, ord(" ")),
                offsets + np.searchsorted(splits, offsets),
            ),
            _NOT_BLANK,
        )

    def _encode_together(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts. One long string encodes much faster than many short ones."""
        text = f" {_DIVIDER} ".encode().join([*words, b""]).decode(errors="replace")
        ids = _encode(self.tokenizer, [text])[0]
        if len(self.divider) == 1 and len(
            delimiter_indices := np.flatnonzero(ids == self.divider)
        ) == len(words):
            return (
                np.delete(ids, delimiter_indices),
                np.diff(delimiter_indices, prepend=-1) - 1,
            )
        ids, offsets = _encode(
            self.tokenizer, [word.decode(errors="replace") for word in words]
        )
        return ids, np.diff(offsets)

    def _store(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], ids])
        self.ids[start : self.used] = ids
        return start

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        if self.used >= CACHE_IDS:
            self.entries.fill(0)
            self.used = 0
        words = self._words(texts)
        slots = (words.hashes >> np.uint64(64 - CACHE_SLOT_BITS)).view(np.int64)
        word_entries = self.entries.take(slots)
        miss_indices = np.flatnonzero(
            (word_entries["hash"] != words.hashes)
            | (word_entries["head"] != words.heads)
        )
        _, first_indices, inverse = np.unique(
            words.hashes[miss_indices], return_index=True, return_inverse=True
        )
        unique_misses = miss_indices[first_indices]

        entries = np.empty(len(unique_misses), self.entries.dtype)
        entries["hash"], entries["head"] = (
            words.hashes[unique_misses],
            words.heads[unique_misses],
        )
        for batch_start in range(0, len(unique_misses), _TEXTS_AT_ONCE):
            batch = slice(batch_start, batch_start + _TEXTS_AT_ONCE)
            ids, lengths = self._encode_together(words.pick(unique_misses[batch]))
            entries["start"][batch], entries["length"][batch] = (
                self._store(ids) + lengths_to_offsets(lengths)[:-1],
                lengths,
            )
        self.entries[slots[unique_misses]] = entries
        word_entries[miss_indices] = entries[inverse]
        lengths = word_entries["length"].astype(np.int64)
        return (
            self.ids[concat_ranges(word_entries["start"], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> tuple[Tokenizer, _WordCache | None]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _WordCache(tokenizer) if _ignores_whitespace(tokenizer) else None


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file path, readable by every executor, and the end-of-document token id."""

    path: str
    end_id: int

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of each text's token ids followed by the end id. Nulls are treated as empty."""
        tokenizer, cache = _load_tokenizer(self.path)
        ids, offsets = (
            cache.encode(texts) if cache else _encode(tokenizer, strings(texts))
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row's full text. Null or empty text yields only the end id."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pack_ragged(*vocabulary.encode(batch["text"])),
                }
            )

    make_importable(documents.sparkSession)
    return (
        select_texts(documents)
        .drop("text_hash")
        .mapInArrow(encode_batches, "doc_id bigint, ids binary")
    )
