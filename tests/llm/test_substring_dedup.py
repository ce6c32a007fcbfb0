"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seektrail.llm import jobs
from seektrail.llm.substring_dedup import (
    remove_duplicate_substrings,
    count_repeated_words,
)
from seektrail.llm.suffix_order import longest_previous_factors, suffix_arrays
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, encode_utf8


def deduplicate_brute_force(rows, length, keep_first):
    texts = sorted(
        ((n, encode_utf8(text)) for n, text in rows),
        key=lambda row: (row[0] is None, row[0]),
    )
    counts, first_seen = Counter(), {}
    for doc_id, text in texts:
        for pos in range(len(text) - length + 1):
            window_hash = hashlib.md5(text[pos : pos + length]).digest()
            counts[window_hash] += 1
            first_seen.setdefault(window_hash, (doc_id, pos))
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            window_hash = hashlib.md5(text[pos : pos + length]).digest()
            if (
                first_seen[window_hash] != (doc_id, pos)
                if keep_first
                else counts[window_hash] > 1
            ):
                mask[pos : pos + length] = b"\1" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, mask) if not removed
        )


def generate_corpus(length):
    rng = random.Random(length)
    passage = generate_text(rng, length // 3)
    original = generate_text(rng, 600)
    texts = [
        *(
            generate_text(rng, rng.randint(0, 90)) + passage + generate_text(rng, 30)
            for _ in range(60)
        ),
        *(
            original[:pos] + "é" + original[pos:]
            for pos in range(0, len(original), 211)
        ),
        *(f"<{n}>{original[7 : 7 + length + n]}#" for n in (-1, 0, 1)),
        *("".join(rng.choices("ab", [15, 1], k=3 * length)) for _ in range(10)),
        *("z" * length, "y" * (length + 1), "to be " * length, original + original),
        generate_text(rng, 20_000) + original[: length + 9],
    ]
    ids = rng.sample(range(1000), len(texts))
    return [
        *zip(ids, texts),
        *EDGE_CASE_ROWS,
        (None, original),
        *[(2000, generate_text(rng, 200))] * 2,
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "bucket_rows"),
    [(400, False, 4096), (400, True, 3), (20, True, 4096), (50, False, 5)],
)
def test_deduplication_matches_brute_force(spark, length, keep_first, bucket_rows):
    rows = generate_corpus(length)
    cleaned = remove_duplicate_substrings(
        documents(spark, rows), length, keep_first, bucket_rows
    )
    assert_same_rows(cleaned, deduplicate_brute_force(rows, length, keep_first))


def shared(left, right):
    return len(os.path.commonprefix([left, right]))


@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, min_length):
    order = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [0, *(shared(text[a:], text[b:]) for a, b in zip(order, order[1:]))]
    longest = [
        max((shared(text[pos:], text[b:]) for b in range(pos)), default=0)
        for pos in order
    ]
    actual = longest_previous_factors(np.array(order), np.array(lcp), min_length)
    assert actual.tolist() == [
        length if length >= min_length else 0 for length in longest
    ]


@given(st.integers(0, 1000), st.integers(1, 30))
def test_induced_suffix_arrays_are_sorted_with_correct_lcp(seed, num_rows):
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, 2, (num_rows, 14), np.uint8)
    starts = rng.integers(0, 8, num_rows)
    ends = rng.integers(8, 15, num_rows)
    for column, order, lcp in suffix_arrays(rows, starts, ends, 7):
        suffixes = [rows[row, column : ends[row]].tobytes() for row in order]
        assert sorted(order) == np.flatnonzero(starts <= column).tolist()
        assert suffixes == sorted(suffixes)
        assert lcp.tolist() == [0, *map(shared, suffixes, suffixes[1:])]


def count_reference_repeated_words(rows, length):
    doc_words = [encode_utf8(text).split() for _, text in rows]
    ngram_index = {}
    for row, words in enumerate(doc_words):
        for pos in range(len(words) - length + 1):
            ngram_index.setdefault(b" ".join(words[pos : pos + length]), []).append(
                (row, pos)
            )
    covered = [set() for _ in rows]
    for row, pos in (
        hit for hits in ngram_index.values() if len(hits) > 1 for hit in hits
    ):
        covered[row].update(range(pos, pos + length))
    return [
        (doc_id, len(positions))
        for (doc_id, _), positions in zip(rows, covered)
        if positions
    ]


def test_detects_repeated_passages_of_short_words_regardless_of_whitespace(spark):
    passage = [str(number) for number in range(51)]
    rows = [
        *generate_corpus(400),
        (7001, "before " + " ".join(passage)),
        (7002, "\n\t".join(passage) + " after"),
        (7003, " ".join(passage[:50]) + " another"),
    ]
    expected = count_reference_repeated_words(rows, 51)
    assert expected[-2:] == [(7001, 51), (7002, 51)]
    assert_same_rows(count_repeated_words(documents(spark, rows), 51), expected)


def test_repeated_passages_job_matches_brute_force(spark, small_dir):
    rows = collect_tuples(
        jobs.read(spark, small_dir, "documents").select("doc_id", "text")
    )
    repeated_word_counts = dict(count_reference_repeated_words(rows, 51))
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        + (
            repeated_word_counts.get(doc_id, 0),
            bool(spans) or doc_id in repeated_word_counts,
        )
        for doc_id, size, spans, cleaned in deduplicate_brute_force(
            rows, 400, keep_first=False
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)
