"""Tokenize text with a ``tokenizers`` file, caching token ids so each distinct word is encoded once per worker."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fitloom.functions.runs import (
    binary_column,
    slices_by_size,
    counts_to_offsets,
    raw_bytes,
    positions_in_runs,
    sum_runs,
)
from fitloom.llm.texts import release_memory

# Bytes of text per encoder batch. Larger batches share more cache lookups but use more memory.
ENCODE_BATCH_BYTES = 3 << 20

_MAX_MEMO_BYTES = 40 << 20
_BYTES_PER_CALL = 2048
# Covers every kind of split point, to detect whether splitting changes a tokenizer's output.
_PROBE_TEXT = "It's  a trial, isn't it?!\nYes:\tthe\n\nend. \n 12 3,4; École ΟΔΟΣ 漢字 \u00a0x \u0301o.com...\r\n  "
# How byte-level and SentencePiece vocabularies represent a space.
_SPACE_MARKERS = ("Ġ", "▁")

_BLANK, _SOLID, _LETTER, _STOP = 1, 2, 4, 8


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def get_shared_tokenizer(
    spark: SparkSession, path: str, control_tokens: Sequence[str] = ()
) -> SharedTokenizer:
    """Load and broadcast a tokenizer. Only the driver needs read access to the file.

    Any ``control_tokens`` missing from the vocabulary get the next free ids. Operators that request the same
    tokenizer share one instance, so each worker holds a single copy.
    """
    shared = _shared(spark.sparkContext, Path(path).read_bytes(), tuple(control_tokens))
    release_memory()
    return shared


@lru_cache(maxsize=4)
def _shared(
    sc: SparkContext, content: bytes, control_tokens: tuple[str, ...]
) -> SharedTokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.add_special_tokens(list(control_tokens))
    return SharedTokenizer(
        _get_vocab_size(tokenizer), sc.broadcast({"definition": tokenizer.to_str()})
    )


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer with a vocabulary size of ``n_ids``."""

    n_ids: int
    _shared: Broadcast

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored on the broadcast value so later tasks can reuse its cache."""
        shared = self._shared.value
        if "encoder" not in shared:
            shared["encoder"] = Encoder(shared["definition"])
        return shared["encoder"]


class Encoder:
    """A caching encoder that matches the tokenizer's ids exactly, without added special tokens, truncation or padding.

    Special token strings are treated as plain text, so a document cannot inject a special token.

    Word-splitting tokenizers never merge across the start of a word, so texts are split there and only uncached
    fragments are tokenized. If splitting changes the ids of a probe text, whole texts are tokenized instead.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocab_size = _get_vocab_size(self._tokenizer)
        self._id_type = np.min_scalar_type(vocab_size)
        self._forget()

        probe = pa.array([_PROBE_TEXT])
        fragment_ids = self._encode_each(_split_into_fragments(probe)[0])[0]
        full_text_ids = self._encode_each(probe)[0]
        self._cuts_texts = self._tokenizer.pre_tokenizer is not None and np.array_equal(
            fragment_ids, full_text_ids
        )

        # A vocabulary marks either the token that ends a word or the one that starts it.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(vocab_size)
        )
        self._marked = np.array(
            [
                (
                    t.endswith(self._suffix)
                    if self._suffix
                    else t.startswith(_SPACE_MARKERS)
                )
                for t in tokens
            ]
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, appending ``end_id`` to each text if given."""
        ids, counts = (
            self._encode_fragments(texts)
            if self._cuts_texts
            else self._encode_each(texts)
        )
        ids = ids.astype("<u4")
        if end_id is None:
            return ids, counts
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def encode_markers(self, markers: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but for trusted strings, whose special tokens are mapped to their ids."""
        self._tokenizer.encode_special_tokens = False
        try:
            return self._encode_each(pa.array(markers, pa.string()))
        finally:
            self._tokenizer.encode_special_tokens = True

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments, n_fragments = _split_into_fragments(texts)
        encoded = fragments.dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)
        offsets = counts_to_offsets(self._counts)
        codes = encoded.indices.to_numpy()
        counts = self._counts[cache_indices][codes]
        return self._ids[
            positions_in_runs(counts, offsets[cache_indices][codes])
        ], sum_runs(counts, n_fragments)

    def _entries(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and caching any misses."""
        if (
            self._known.nbytes + self._ids.nbytes + self._counts.nbytes
            > _MAX_MEMO_BYTES
        ):
            self._forget()
        matches = pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            fragments.take(misses).view(pa.string()), r"^ \pL+$"
        ).to_numpy(False)
        for rows, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_each),
        ):
            cache_indices[rows] = len(self._known) + np.arange(len(rows))
            uncached = fragments.take(rows)
            ids, counts = encode(uncached)
            self._known = pa.concat_arrays([self._known, uncached])
            self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate(
                [self._counts, counts]
            )
        return cache_indices

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._counts = np.empty(0, self._id_type), np.empty(0, np.int32)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed alphabetic words as one text, then split the ids at the word boundary markers.

        Equivalent to :meth:`_encode_each` for these words, but twice as fast.
        """
        data, offsets = raw_bytes(words)
        ids = [np.empty(0, self._id_type)]
        counts = np.zeros(len(words), np.int32)
        for rows in slices_by_size(np.diff(offsets), _BYTES_PER_CALL):
            text = data[offsets[rows.start] : offsets[rows.stop]].tobytes().decode()
            chunk_ids = np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                self._id_type,
            )
            boundaries = np.flatnonzero(self._marked[chunk_ids])
            lengths = (
                np.diff(boundaries + 1, prepend=0)
                if self._suffix
                else np.diff(boundaries, append=len(chunk_ids))
            )
            if len(boundaries) != rows.stop - rows.start or lengths.sum() != len(
                chunk_ids
            ):
                chunk_ids, lengths = self._encode_each(words[rows])
            ids.append(chunk_ids)
            counts[rows] = lengths
        return np.concatenate(ids), counts

    def _encode_each(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each value as a separate text."""
        ids = [np.empty(0, self._id_type)]
        counts = np.zeros(len(values), np.int32)
        values = values.cast(pa.binary())
        for rows in slices_by_size(
            pc.binary_length(values).to_numpy(), _BYTES_PER_CALL
        ):
            texts = [
                value.decode(errors="replace")
                for value in values[rows].to_numpy(zero_copy_only=False)
            ]
            encoded = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self._id_type))
            counts[rows] = np.bincount(
                np.array(encoded.word_ids, np.intp), minlength=len(texts)
            )
        return np.concatenate(ids), counts


def _get_vocab_size(tokenizer: Tokenizer) -> int:
    return max(tokenizer.get_vocab().values()) + 1


def _build_byte_class_table() -> bytes:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(b" \t\n\r")] = _BLANK
    byte_classes[0x21:] = _SOLID
    # UTF-8 lead bytes of non-ASCII whitespace, among other characters.
    byte_classes[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
    byte_classes[list(string.ascii_letters.encode())] |= _LETTER
    byte_classes[list(b".,;:!?")] |= _STOP
    return byte_classes.tobytes()


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying, returning the fragments and the fragment count per text.

    Splits occur before the whitespace character that precedes a word, also after it unless it is a space, and
    between a letter and punctuation.
    """
    data, offsets = raw_bytes(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(_build_byte_class_table()), np.uint8
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    before_word = (
        (byte_classes[:-1] == _BLANK)
        & (byte_classes[1:] & _SOLID > 0)
        & ~is_split[1:-1]
    )
    is_split[:-2] |= before_word
    is_split[1:-1] |= before_word & (data[:-1] != ord(" "))
    is_split[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (byte_classes[1:] & _STOP > 0)
    split_offsets = np.flatnonzero(is_split)
    return binary_column(data, split_offsets), np.diff(
        np.searchsorted(split_offsets, offsets)
    )
