"""Tests for deleted interpolation, checked against a dictionary-based reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    run_sql,
    word,
    extract_words,
)
from tillwise.llm import tally
from tillwise.llm.language_model import fit_mixture_weights, score_texts
from tillwise.llm.queries import language_model_scores


def tokens_of(text: str | None) -> list:
    return [*extract_words(ascii_lower(text)), None]


def get_ngrams_per_token(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    padded = [0] * order + tokens_of(text)
    return [
        [tuple(padded[end - n : end + 1]) for n in range(order)]
        for end in range(order, len(padded))
    ]


def count(texts: list, order: int) -> Counter:
    """Count n-grams and their contexts. Context keys have ``...`` in place of the last token."""
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in get_ngrams_per_token(text, order)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], ...) for ngram in ngrams)


def get_usable_component_mask(bucket: tuple) -> np.ndarray:
    return np.array([1, *bucket]) > 0


def brute_force_scores(rows: list[tuple], order: int) -> list[tuple]:
    """Compute the expected scores for ``(doc_id, text, held_out)`` rows."""
    train_texts = [text for _, text, held_out in rows if not held_out]
    counts = count(train_texts, order)
    n_train_tokens = counts[...,]
    vocab_size = len({token for text in train_texts for token in tokens_of(text)})

    def estimate_probs(text, leave_one_out: bool):
        excluded_counts = count([text] * leave_one_out, order)
        for ngrams in get_ngrams_per_token(text, order):
            context_counts = [
                counts[*ngram[:-1], ...] - excluded_counts[*ngram[:-1], ...]
                for ngram in ngrams
            ]
            probs = [
                (counts[ngram] - excluded_counts[ngram]) / max(n, 1)
                for ngram, n in zip(ngrams, context_counts)
            ]
            bucket = (
                context_counts[0] > 0,
                *[math.ceil(n.bit_length() / 2) for n in context_counts[1:]],
            )
            yield bucket, [1 / (vocab_size + 1), *probs]

    patterns_by_bucket = defaultdict(Counter)
    for text in train_texts:
        for bucket, (uniform, *probs) in estimate_probs(text, leave_one_out=True):
            patterns_by_bucket[bucket][
                uniform, *[prob and 2.0 ** round(math.log2(prob)) for prob in probs]
            ] += 1
    weights = {
        bucket: fit_mixture_weights(
            np.array([*freqs]),
            np.array([*freqs.values()]),
            get_usable_component_mask(bucket),
        )
        for bucket, freqs in patterns_by_bucket.items()
    }

    def score(text, leave_one_out: bool) -> float:
        estimates = estimate_probs(text, leave_one_out)
        return sum(
            math.log10(
                np.average(
                    probs,
                    weights=weights.get(bucket, get_usable_component_mask(bucket)),
                )
            )
            for bucket, probs in estimates
        )

    results = []
    for doc_id, text, held_out in rows:
        unigram_counts = [counts[token,] for token in tokens_of(text)]
        base_score = sum(
            math.log10((n + 0.1) / (n_train_tokens + 0.1 * (vocab_size + 1)))
            for n in unigram_counts
        )
        scores = (
            base_score,
            score(text, leave_one_out=False),
            score(text, leave_one_out=not held_out),
        )
        results.append(
            (
                doc_id,
                held_out,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                n_train_tokens,
                *scores,
            )
        )
    return results


def generate_predictable_text(rng: random.Random, n_phrases: int) -> str:
    """Generate text from a fixed set of four-word phrases, so that words are predictable from their context."""
    phrase_rngs = [random.Random(rng.randrange(60)) for _ in range(n_phrases)]
    return " ".join(word(phrase_rng) for phrase_rng in phrase_rngs for _ in range(4))


@pytest.mark.parametrize(
    ("order", "layout"),
    [(3, {}), (3, {"block_bytes": 2000, "fan": 3}), (1, {}), (5, {})],
)
def test_edge_case_scores_match_brute_force_for_any_block_size(spark, order, layout):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_predictable_text(rng, rng.randrange(20)) for _ in range(80)],
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[30]), (None, "only once")]
    scores_df = score_texts(
        documents(spark, rows), F.col("doc_id") % 5 == 0, order, **layout
    )
    rows_with_split = [
        (doc_id, text, doc_id is not None and doc_id % 5 == 0) for doc_id, text in rows
    ]
    assert_same_rows(scores_df, brute_force_scores(rows_with_split, order))


def test_score_depends_on_word_order_and_long_text_is_not_truncated(spark):
    rng = random.Random(1)
    fluent = generate_predictable_text(rng, 100)
    shuffled = " ".join(rng.sample(fluent.split(), 400))
    texts = [
        fluent,
        shuffled,
        "again " * 600_000,
        *[generate_predictable_text(rng, 30) for _ in range(100)],
    ]
    scored = (
        score_texts(documents(spark, enumerate(texts)), F.col("doc_id") < 2)
        .orderBy("doc_id")
        .take(3)
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[0].score > scored[0].base_score / 3 > scored[1].score
    assert scored[2].n_tokens == scored[2].n_known == 600_001


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    texts = dict(run_sql(sample_dir, "documents", "SELECT doc_id, text FROM documents"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token
        for i, text in texts.items()
        if i not in held_out_ids
        for token in tokens_of(text)
    )
    scores_df = language_model_scores(spark, sample_dir)
    expected = [
        (
            i,
            i in held_out_ids,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
        )
        for i, tokens in zip(texts, map(tokens_of, texts.values()))
    ]
    assert_same_rows(
        scores_df.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        expected,
    )
    model_score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > baseline_score


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_texts(documents(spark, []), F.lit(False)).isEmpty()
    scores_df = score_texts(documents(spark, [(1, "a b")]), F.lit(True))
    assert_same_rows(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0, 0.0)])


def test_expectation_maximisation_recovers_true_mixture_weights():
    components = np.array([[0.5, 0.1, 0.0], [0.3, 0.1, 0.0], [0.2, 0.8, 0.0]])
    token_counts = 1e7 * components @ [0.3, 0.7, 0.0]
    fitted_weights = fit_mixture_weights(
        components, token_counts, np.array([True, True, False])
    )
    assert fitted_weights == pytest.approx([0.3, 0.7, 0.0], abs=1e-4)


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_delta_encoding_round_trips_keys_in_any_order(keys):
    assert (
        tally.delta_decode(tally.delta_encode(np.array(keys, np.uint64))).tolist()
        == keys
    )
