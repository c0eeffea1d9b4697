"""Test rule statistics against a brute-force reference, and the isolation forest on unseen documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    table,
    extract_words,
)
from tillwise.llm.isolation_forest import IsolationForest
from tillwise.llm.quality import find_best_threshold, drop_low_quality, classify_quality
from tillwise.llm.queries import quality_verdicts
from tillwise.llm.rule_statistics import count_in_texts

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: " | ".join(text.split()),
    lambda text: "### ".join(text.split()),
    lambda text: "!! ".join(text.upper().split()),
]


def compute_base_counts(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@given(st.lists(st.text("ab# \n\r\x0b 😀", max_size=30), min_size=1, max_size=6))
def test_batched_counts_match_brute_force_per_text(texts):
    counts = count_in_texts(pa.array(texts))
    assert list(zip(*[counts[name] for name in BASE_COUNTS])) == [
        compute_base_counts(text) for text in texts
    ]


def test_sample_counts_are_exact_and_verdicts_match_labels(spark, sample_dir):
    texts = dict(run_sql(sample_dir, "documents", "SELECT doc_id, text FROM documents"))
    quality_labels = dict(
        run_sql(sample_dir, "labels", "SELECT doc_id, quality FROM labels")
    )
    verdicts = quality_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == len(texts)
    for row in verdicts:
        assert row[1:6] == compute_base_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (
            not row.base_failed and quality_labels.get(row.doc_id, row.kept)
        )


def test_rejects_unlabelled_corrupted_text_and_keeps_prose_of_any_length(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(60, 400)) for _ in range(500)] + [
        generate_text(rng, 100_000)
    ]
    is_corrupted = [doc_id % 5 == 1 for doc_id in range(len(texts))]
    texts = [
        rng.choice(TEXT_CORRUPTIONS)(text) if corrupt else text
        for text, corrupt in zip(texts, is_corrupted)
    ]
    labels_df = labels(
        spark, [(doc_id, int(not is_corrupted[doc_id])) for doc_id in range(250)]
    )
    classified_df = classify_quality(
        documents(spark, enumerate(texts)), labels_df, max_examples=150
    )
    expected = [
        (doc_id, False, not corrupt) for doc_id, corrupt in enumerate(is_corrupted)
    ]
    assert_same_rows(classified_df.select("doc_id", "base_failed", "kept"), expected)


def test_base_rules_apply_exact_thresholds_and_decide_verdict_without_labels(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    half_repeated = [*distinct_words[:30], *["again"] * 30]
    texts = [
        *map(
            " ".join,
            [distinct_words, distinct_words[1:], half_repeated, half_repeated[1:]],
        ),
        *EDGE_CASE_TEXTS,
    ]
    classified_df = classify_quality(
        documents(spark, enumerate(texts)), labels(spark, [(0, None), (None, 1)])
    )
    expected = [
        (doc_id, *compute_base_counts(text), doc_id in (0, 2))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(classified_df.select("doc_id", *BASE_COUNTS, "kept"), expected)


def test_filters_by_text_when_ids_are_null_or_duplicated(spark):
    text_a, text_b = (generate_text(random.Random(seed), 80) for seed in (1, 2))
    docs_df = documents(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (1, "short"),
            (None, text_b),
            (None, None),
            (2, text_b),
        ],
    )
    filtered_df = drop_low_quality(docs_df, labels(spark, [(1, 1), (1, 1), (2, 1)]))
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [(1, text_a), (1, text_a), (None, text_b), (2, text_b)],
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_quality(documents(spark, []), labels(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("gains", "threshold"),
    [
        ({0.3: -40, 0.5: -4, 0.7: 3, 0.9: 2}, 0.6),
        ({0.3: -40, 0.5: 4, 0.7: -4, 0.9: 2}, 0.8),
        ({0.3: -40, 0.5: 9, 0.7: -4, 0.9: 2}, 0.4),
        ({0.3: -40, 0.5: -4}, 1.0),
        ({}, 1.0),
    ],
)
def test_threshold_is_midpoint_of_best_split(gains, threshold):
    assert find_best_threshold(gains) == pytest.approx(threshold)


def test_anomaly_scores_increase_with_distance_even_for_constant_feature():
    training_data = np.column_stack(
        [np.random.default_rng(0).normal(size=500), np.zeros(500)]
    )
    forest = IsolationForest(training_data, margin=0.05)
    for points in ([[0, 0], [2, 0], [5, 0], [50, 0]], [[0, 0], [0, 0.1], [0, 1]]):
        scores = forest.anomaly_scores(np.array(points))
        assert (np.diff(scores) > 0).all() and scores[0] < 0.5 < 0.75 < scores[-1] < 1
