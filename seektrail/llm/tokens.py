"""Tokenize texts with the ``tokenizers`` library.

Each text's token ids are packed into one binary value of little-endian unsigned 32-bit integers,
so the JVM can copy and checksum them without processing each id.
"""

import json
import os
import string
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seektrail.llm.texts import Texts, chain, load_uint64_windows, keep_first_bytes

TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 18
_WORD_BATCH_SIZE = 1 << 16
_KEY_BYTES = 23


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A faster way to get the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts
    are split at those boundaries and each distinct word is encoded once and cached. The cache is
    cleared when it reaches `remembered_ids` token ids. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str, remembered_ids: int = 1 << 23):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._endings, self._openings = _build_split_flags(json.loads(tokenizer_json))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._remembered_ids = remembered_ids
        self._forget()

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must be valid UTF-8."""
        for texts in Texts.of(column).portions(_CHUNK_BYTES):
            split_mask = self._may_cut(texts.data)
            split_mask[texts.offsets] = True
            word_offsets = np.flatnonzero(split_mask)
            batch_starts = range(0, max(len(word_offsets) - 1, 1), _WORD_BATCH_SIZE)
            batches = (
                self._look_up(texts.data, word_offsets[i : i + _WORD_BATCH_SIZE + 1])
                for i in batch_starts
            )
            token_ids, lengths = zip(*batches)
            token_offsets = np.cumsum(np.concatenate([[0], *lengths]))
            text_starts = token_offsets[
                np.searchsorted(word_offsets, texts.offsets[1:-1])
            ]
            yield from np.split(
                np.concatenate(token_ids, dtype=TOKEN_DTYPE), text_starts
            )

    def _look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts of the words delimited by `offsets`."""
        if len(self._ids) >= self._remembered_ids:
            self._forget()
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        word_ids, cache_misses = self._words.number(_word_keys(data, offsets))
        self._learn(*_gather(data, offsets, cache_misses))
        token_ids, token_offsets = _gather(
            np.asarray(self._ids), np.asarray(self._bounds), word_ids
        )
        return token_ids, np.diff(token_offsets)

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = _WordTable(), array("I"), array("q", [0])

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint8(0), data)
        candidates = np.flatnonzero(self._openings.take(data[1:]) != 0) + 1
        prev_bytes = shifted[candidates - 1].astype(np.int64) << 8 | shifted[candidates]
        split_mask = np.zeros(len(shifted), bool)
        split_mask[candidates] = (
            self._endings[prev_bytes] & self._openings[data[candidates]]
        )
        return split_mask

    def _learn(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Encode and cache new words, concatenating them where safe for a 3x speedup."""
        text = data.tobytes()
        split_offsets = offsets[~self._may_cut(data)[offsets]]
        segments = [
            text[start:end].decode() for start, end in pairwise(split_offsets.tolist())
        ]
        num_cached, ends = len(self._ids), []
        for encoding in self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        ):
            self._ids.fromlist(encoding.ids)
            ends.append(len(self._ids))
        if len(split_offsets) < len(offsets):
            cumulative_bytes = np.cumsum(self._token_bytes[self._ids[num_cached:]])
            ends = (
                num_cached + np.searchsorted(cumulative_bytes, offsets[1:], "right")
            ).tolist()
        self._bounds.fromlist(ends)


def _gather(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate the spans of `values` at `indices` and return them with their new offsets."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    new_offsets = np.append(0, np.cumsum(lengths))
    return (
        values[
            np.repeat(starts - new_offsets[:-1], lengths) + np.arange(new_offsets[-1])
        ],
        new_offsets,
    )


class _WordTable:
    """A vectorized open-addressing hash table that assigns sequential ids to distinct keys."""

    def __init__(self):
        self._keys = np.empty((0, 3), np.uint64)
        self._slots = np.empty(0, np.int32)
        self._count = 0

    def number(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's id, and the indices in `keys` of newly inserted keys, in id order."""
        self._reserve(self._count + len(keys))
        ids = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots, inserted = self._home(keys), [pending[:0]]
        while len(pending):
            probed_ids = self._slots[slots]
            empty = np.flatnonzero(probed_ids < 0)
            to_insert = empty[np.unique(slots[empty], return_index=True)[1]]
            new_ids = np.arange(self._count, self._count + len(to_insert))
            self._slots[slots[to_insert]], self._keys[new_ids] = (
                new_ids,
                keys[to_insert],
            )
            self._count += len(to_insert)
            inserted.append(pending[to_insert])
            probed_ids[empty] = self._slots[slots[empty]]
            ids[pending] = probed_ids
            key_diff = self._keys.take(probed_ids, axis=0) ^ keys
            collided = np.flatnonzero(key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2])
            keys = keys[collided]
            pending = pending[collided]
            slots = self._next(slots[collided])
        return ids, np.concatenate(inserted)

    def _reserve(self, min_capacity: int) -> None:
        if min_capacity <= len(self._keys):
            return
        existing_keys = self._keys[: self._count]
        capacity = 1 << min_capacity.bit_length()
        self._keys = np.empty((capacity, 3), np.uint64)
        self._keys[: self._count] = existing_keys
        self._slots = np.full(2 * capacity, -1, np.int32)
        ids = np.arange(self._count)
        slots = self._home(existing_keys)
        while len(ids):
            empty = self._slots[slots] < 0
            self._slots[slots[empty]] = ids[empty]
            collided = self._slots[slots] != ids
            ids = ids[collided]
            slots = self._next(slots[collided])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return self._next(
            chain(chain(keys[:, 0], keys[:, 1]), keys[:, 2]).view(np.int64)
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each word's bytes and length into three integers, using a 128-bit hash if too long."""
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    windows = load_uint64_windows(data)
    keys = np.zeros((len(starts), 3), np.uint64)
    keys[:, 0] = keep_first_bytes(windows[starts], lengths)
    keys[:, 2] = np.minimum(lengths, _KEY_BYTES + 1) << 56
    for part in (1, 2):
        long_words = np.flatnonzero(lengths > 8 * part)
        part_bytes = keep_first_bytes(
            windows[starts[long_words] + 8 * part], lengths[long_words] - 8 * part
        )
        keys[long_words, part] |= part_bytes
    for word_idx in np.flatnonzero(lengths > _KEY_BYTES):
        digest = xxhash.xxh3_128_intdigest(
            data[offsets[word_idx] : offsets[word_idx + 1]]
        )
        keys[word_idx, :2] = divmod(digest, 1 << 64)
    return keys


def _build_split_flags(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build bit-flag lookup tables for the two bytes before a position and the byte after it.

    A split is allowed where both lookups share a flag: before whitespace that follows
    non-whitespace, and before punctuation that follows a letter or digit. Only one- and two-byte
    characters are considered.
    """
    left_flags = np.zeros((256, 256), np.uint8)
    right_flags = np.zeros(256, np.uint8)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return left_flags.ravel(), right_flags

    space_flag, punct_flag = 1, 2
    right_flags[list(string.whitespace.encode())] = space_flag
    right_flags[list(string.punctuation.encode())] = punct_flag
    right_flags[list("".join(token["content"] for token in added_tokens).encode())] = 0
    left_flags[:, list(string.punctuation.encode())] = space_flag
    left_flags[:, list((string.ascii_letters + string.digits).encode())] = (
        space_flag | punct_flag
    )
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x800))):
        left_flags[tuple(letter.encode())] = space_flag | punct_flag
    return left_flags.ravel(), right_flags


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder, whose word cache is reused across tasks.

    The tokenizer JSON is broadcast, so executors do not need a copy of the file.
    """
    broadcast = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["json"])
        return broadcast.value["encoder"]

    return get_encoder
