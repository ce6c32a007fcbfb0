"""Tests for filter audit decision diagrams and counts, checked against every filter order."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seektrail.definitions import load_definition
from seektrail.llm import jobs
from seektrail.llm.diagrams import CountDiagram
from seektrail.llm.filter_audit import audit_filters, basic_filters
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    frame,
    generate_text,
    encode_utf8,
)


def numbered_words(count: int, distinct: int) -> str:
    return " ".join(f"w{n % distinct}" for n in range(count))


# Texts on both sides of each filter's threshold.
BOUNDARY_CASES = [
    *(numbered_words(199, 199), numbered_words(200, 100), numbered_words(201, 100)),
    numbered_words(199, 199) + "\x0bw\x0c",
    numbered_words(199, 199) + " w\x1cw\x85w",
    *("A" + "🙂" * 49, "A" + "🙂" * 48, "É" * 9, "a A a A", "a a a A a"),
    *(f"{numbered_words(200, 200)} {symbol}" for symbol in "#$%&*|@"),
    "A very long text. " * 100_000,
]


def brute_force(
    rows: list[tuple], good_ids: set[int], toxic_ids: set[int]
) -> list[tuple]:
    """Return expected audit rows by applying the five filters to each part in every order."""

    def evaluate_filters(doc_id: int | None, text: str) -> dict[str, bool]:
        words = encode_utf8(text).split()
        same_text_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == text and other_id is not None
        ]
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
        }

    docs_by_part, steps, shapley = {}, [], Counter()
    for doc_id, text, source in rows:
        failed = {
            filter_id
            for filter_id, fails in evaluate_filters(doc_id, text or "").items()
            if fails
        }
        docs_by_part.setdefault(source or "", []).append((doc_id, failed))
    for part, part_docs in docs_by_part.items():
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = part_docs, []
            for step, filter_id in enumerate(order, 1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in already_removed)
                unique_fails = sum(failed == {filter_id} for _, failed in part_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique_fails,
                        *removed_by_label,
                    )
                )
                shapley[part, filter_id] += len(removed)
                already_removed += removed
    filter_ids = (row[1][row[2] - 1] for row in steps)
    return [
        (*row, shapley[row[0], filter_id], filter_id)
        for row, filter_id in zip(steps, filter_ids)
    ]


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 5), st.lists(st.integers(0, 31), min_size=1, max_size=60))
def test_swaps_visit_every_order_once_with_correct_weights(num_variables, raw_masks):
    masks = [mask % 2**num_variables for mask in raw_masks]
    diagram = CountDiagram(
        {mask: (count,) for mask, count in Counter(masks).items()}, num_variables
    )
    orders = []
    for path in diagram.every_order():
        orders.append(tuple(step.variable for step in path))
        remaining = masks
        for variable, kept, removed in path:
            input_count, remaining = len(remaining), [
                mask for mask in remaining if not mask >> variable & 1
            ]
            assert (kept, removed) == (
                (len(remaining),),
                (input_count - len(remaining),),
            )
    assert sorted(orders) == list(permutations(range(num_variables)))


def test_reordered_diagram_size_matches_rebuilt_diagram():
    assert len(CountDiagram(dict.fromkeys(range(32), (1,)), 5)) == 5
    paired_masks = {mask: (1,) for mask in range(16) if mask & 3 == mask >> 2}
    diagram = CountDiagram(paired_masks, 4)
    sizes = set()
    for _ in diagram.every_order():
        reordered_masks = (
            sum((m >> bit & 1) << level for level, bit in enumerate(diagram.order))
            for m in paired_masks
        )
        assert len(diagram) == len(
            CountDiagram(dict.fromkeys(reordered_masks, (1,)), 4)
        )
        sizes.add(len(diagram))
    assert sizes == {6, 9}


def test_audit_matches_brute_force_for_every_filter_order(spark):
    rng = random.Random(0)
    texts = [
        *BOUNDARY_CASES,
        *(generate_text(rng, rng.randrange(100, 700)) for _ in range(40)),
    ]
    texts += rng.choices(texts[:10], k=10) + [texts[1]] * 30
    rows = [
        (n, text, rng.choice(["hot"] * 5 + ["Hot", "", None]))
        for n, text in enumerate(texts)
    ]
    rows += [
        *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS),
        (None, texts[1], "odd"),
    ]
    label_rows = [
        (rng.randrange(120), *rng.choices([True, False, None], k=2)) for _ in range(150)
    ]
    good_ids, toxic_ids = (
        {row[0] for row in label_rows if row[column]} for column in (1, 2)
    )
    label_schema = {"doc_id": pa.int64(), "good": pa.bool_(), "mask": pa.bool_()}
    labels_df = frame(spark, [*label_rows, (None, True, True)], **label_schema).select(
        *label_schema
    )
    audit_df = audit_filters(documents(spark, rows), basic_filters(), "E", labels_df)
    assert_same_rows(audit_df, brute_force(rows, good_ids, toxic_ids))


def test_audit_supports_custom_filters_and_grouping_column(spark):
    docs_df = documents(spark, [(1, "a", "x"), (2, None, "x"), (3, "a", None)])
    filters = {"s": F.col("source") == "x", "t": F.col("text") == "a"}
    assert_same_rows(
        audit_filters(docs_df, filters, part="label"),
        [
            ("extra", "st", 1, 1, 2, 0, 1, 3, "s"),
            ("extra", "st", 2, 0, 1, 1, 1, 3, "t"),
            ("extra", "ts", 1, 1, 2, 0, 1, 3, "t"),
            ("extra", "ts", 2, 0, 1, 1, 1, 3, "s"),
        ],
    )
    with pytest.raises(ValueError, match="its own letter"):
        audit_filters(docs_df, filters, repeats="s")


def test_job_matches_sql_definition(spark, medium_dir):
    audit_df = jobs.filter_orders(spark, medium_dir)
    assert_matches_sql(audit_df, medium_dir, load_definition("filter_orders"))
