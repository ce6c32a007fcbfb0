"""Tests for encoding, token files and sequence packing, using `tokenizers` as the reference."""

import io
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seektrail.llm.packing import (
    assemble_sequences,
    encode_pieces,
    pack_pieces,
    plan_patterns,
)
from seektrail.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from seektrail.llm.token_files import read_token_files, write_token_files
from seektrail.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, frame, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,'!|<>_7aZéß×я字́🙂\x00",
    *("'s", "'ll", "  ", " the", "<|endoftext|>", "antidisestablishmentarianism"),
]
_rng = random.Random(0)
ROWS = [
    *EDGE_CASE_ROWS,
    *((3 * i, generate_text(_rng, _rng.randint(1, 60))) for i in range(300)),
    (1, generate_text(_rng, 60_000)),
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    path = tokenizer_file(request.param)
    return Encoder(
        Path(path).read_text("utf-8"), remembered_ids=2000
    ), Tokenizer.from_file(path)


def encode_token_bytes(tokenizer, text, end_id):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], TOKEN_DTYPE).tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8)
)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    encoded = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def build_seekable_file(contents: dict) -> bytearray:
    sink = io.BytesIO()
    writer = SeekableWriter(sink)
    for doc_id, content in contents.items():
        writer.add(doc_id, content)
    writer.finish()
    return bytearray(sink.getvalue())


def test_standard_zstd_decoder_reads_seekable_file():
    data = build_seekable_file({1: b"abc" * 50, 2: b"", None: b"xyz"})
    assert data.endswith(b"\x04\x00\x00\x00\x80\xb1\xea\x92\x8f")
    stream = zstandard.ZstdDecompressor().stream_reader(
        bytes(data), read_across_frames=True
    )
    assert stream.read() == b"abc" * 50 + b"xyz"


def test_corruption_is_detected_and_isolated_to_one_frame():
    data = build_seekable_file({1: b"first", 2: b"second"})
    data[data.index(b"first")] ^= 1
    reader = SeekableReader(io.BytesIO(data))
    assert reader.doc_ids == [1, 2]
    assert reader.read(1) == b"second"
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(0)
    for truncated in (data[:-1], data[1:], data[:3]):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_round_trip_documents_in_order(spark, tmp_path, tokenizer, end_id):
    path = str(tmp_path / "token files")
    manifest = write_token_files(
        documents(spark, ROWS), path, tokenizer_file(), end_id, 1000
    )
    assert manifest.count() > 8
    rows = collect_tuples(read_token_files(spark, path).orderBy("start"))
    doc_ids, starts, ids = map(list, zip(*rows))
    expected = [
        (doc_id, encode_token_bytes(tokenizer, text, end_id)) for doc_id, text in ROWS
    ]
    assert Counter(zip(doc_ids, ids)) == Counter(expected)
    assert doc_ids == [*sorted(doc_ids[:-1]), None]
    assert starts == list(
        accumulate((len(encoded) // 4 for encoded in ids[:-1]), initial=0)
    )

    subset = {6, 600, 9004, 123_456}
    assert_same_rows(
        read_token_files(spark, path, subset), [r for r in rows if r[0] in subset]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), path, tokenizer_file(), end_id)


@given(st.lists(st.integers(1, 24), max_size=80))
def test_patterns_match_worst_fit_decreasing_packing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 24:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = plan_patterns(Counter(lengths), 24)
    assert sorted(pack_sizes) == sorted(
        p.used for p in patterns for _ in range(p.packs)
    )
    packed = [
        n for p in patterns for n, repeats in p.pieces for _ in range(repeats * p.packs)
    ]
    assert sorted(packed) == sorted(lengths)


def test_packing_includes_every_token_once_without_gaps(spark, tokenizer):
    pieces = encode_pieces(
        documents(spark, ROWS), tokenizer_file(), end_id=1, capacity=100
    )
    packed = pack_pieces(pieces, 100)
    rows = packed.collect()
    expected = Counter(
        (doc_id, offset // 4, ids[offset : offset + 400], len(ids) // 4)
        for doc_id, ids in (
            (doc_id, encode_token_bytes(tokenizer, text, 1)) for doc_id, text in ROWS
        )
        for offset in range(0, len(ids), 400)
    )
    assert (
        Counter((r.doc_id, r.start, bytes(r.ids), r.doc_tokens) for r in rows)
        == expected
    )

    sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (4 * row.offset, 4 * row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
        )
        sequences[row.sequence_id] += row.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row.length for row in rows) > 0.98 * 100 * len(sequences)
    for sequence_id, ids, lengths in collect_tuples(
        assemble_sequences(packed, 100, pad_id=7)
    ):
        padding = 0 if sum(lengths).bit_count() == 1 else 100 - sum(lengths)
        assert padding >= 0 and ids == sequences[sequence_id] + b"\x07\0\0\0" * padding
    assert_same_rows(pack_pieces(pieces.repartition(5), 100), collect_tuples(packed))


def test_packs_equal_length_pieces_and_preserves_extra_columns(spark):
    packed = pack_pieces(frame(spark, [(3,)] * 1000, length=pa.int32()), 10)
    expected = [("extra", i // 3, i % 3 * 3) for i in range(1000)]
    assert_same_rows(packed.select("before", "sequence_id", "offset"), expected)


def test_seed_shuffles_whole_sequences_and_preserves_map_column(spark):
    rows = [(number % 9 + 1, [("number", number)]) for number in range(300)]
    pieces = frame(
        spark, rows, length=pa.int32(), tags=pa.map_(pa.string(), pa.int32())
    )

    def collect_sequences(seed: int | None) -> list[list]:
        sequences = defaultdict(list)
        for row in pack_pieces(pieces, 10, seed).collect():
            sequences[row.sequence_id].append((row.offset, row.tags["number"]))
        return [sorted(sequences[sequence_id]) for sequence_id in range(len(sequences))]

    unshuffled = collect_sequences(None)
    shuffled = collect_sequences(1)
    assert unshuffled != shuffled and sorted(unshuffled) == sorted(shuffled)
    assert sorted(number for sequence in shuffled for _, number in sequence) == list(
        range(300)
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(frame(spark, [(3,), (11,), (None,)], length=pa.int64()), 10)
