"""Tests for exact deduplication, checked against a reference that groups by full text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, run_sql
from tillwise.llm import exact_dedup
from tillwise.llm.definitions import EXACT_DUPLICATES_SQL
from tillwise.llm.exact_dedup import (
    compute_chunk_signatures,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillwise.llm.queries import exact_copies

LONG_TEXT = generate_text(random.Random(1), 150_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[2:8],
    " ",
    "two words",
    " two words ",
    "a b c d",
    "c d a b",
    "a b  c\nd",
]


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_report_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir),
        run_sql(sample_dir, "documents", EXACT_DUPLICATES_SQL),
    )


def test_edge_case_and_long_texts_are_compared_in_full(spark):
    rows = list(
        enumerate(
            [*TEXTS, LONG_TEXT, LONG_TEXT.replace(" ", "\t "), LONG_TEXT + "x"],
            start=-3,
        )
    )
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).drop("row_key"),
        brute_force_duplicates(rows),
    )


@pytest.mark.usefixtures("as_if_large")
def test_chunk_hash_collisions_and_hot_keys_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_chunk_hash", lambda chunk: F.length(chunk).cast("long") % 2
    )
    rows = list(enumerate([*TEXTS, *["the same again"] * 40, "the same agaim"]))
    actual_df = find_exact_duplicates(documents(spark, rows), words_per_chunk=2)
    assert_same_rows(actual_df.drop("row_key"), brute_force_duplicates(rows))


def test_insertion_changes_only_the_containing_chunk(spark):
    text = generate_text(random.Random(2), 4000)
    signatures_df = compute_chunk_signatures(
        documents(spark, [(1, text), (2, f"a new start {text}")])
    )
    assert "Python" not in get_physical_plan(signatures_df)
    original, modified = (
        row.recipe.split() for row in signatures_df.orderBy("doc_id").collect()
    )
    assert (
        len(original) > 10
        and original[0] != modified[0]
        and original[1:] == modified[1:]
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = documents(
        spark,
        [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b"), (5, "c"), (9, "c")],
    )
    expected_report = [
        (None, 5, 3, False),
        *[(5, 5, 3, True)] * 2,
        *[(None, None, 2, True)] * 2,
    ]
    expected_report += [(5, 5, 2, True), (9, 5, 2, False)]
    assert_same_rows(
        find_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept"),
        expected_report,
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(5, "a", "mine"), (None, "b", "mine"), (5, "c", "mine")]
    assert_same_rows(deduped_df.select("doc_id", "text", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
