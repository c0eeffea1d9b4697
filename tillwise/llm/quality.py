"""Quality filtering with two fixed rules, followed by an isolation forest over the rule statistics.

The forest is trained on documents labelled good, and its threshold is tuned on all labelled rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import hash_sample, filter_by_row_keys
from tillwise.llm.isolation_forest import IsolationForest
from tillwise.llm.rule_statistics import compute_rule_statistics
from tillwise.operators.joins import lookup_join
from tillwise.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_EXAMPLES = 20_000
# Cost of rejecting a good document, relative to keeping a low-quality one.
FALSE_REJECTION_COST = 4.0

# The forest's features are ratios, where differences of a few hundredths are insignificant.
_THRESHOLD_MARGIN = 0.05
# Scores are quantised to this many steps, so that a bounded-size histogram represents them exactly.
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the score above which rows are rejected. Without a forest every score is 0."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def anomaly_score(self) -> Column:
        """Return the anomaly score column for the output of :func:`compute_rule_statistics`."""
        if self.forest is None:
            return F.lit(0.0)

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            feature_matrix = features.flatten().to_numpy().reshape(len(features), -1)
            return pa.array(
                np.rint(self.forest.anomaly_scores(feature_matrix) * _SCORE_STEPS)
                / _SCORE_STEPS
            )

        return score(_features())


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Classify ``docs`` (``doc_id``, ``text``) with a model trained on ``labels`` (``doc_id``, ``quality``).

    Returns the columns of :func:`compute_rule_statistics` plus ``base_failed``, ``anomaly_score`` and
    ``kept``. A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEATED_PERCENT`` of its words in repeated trigrams. Any other text is kept if
    its score is at or below the threshold. Document length itself is not a model feature.

    Rows with null or duplicate ids are classified normally. Empty input returns an empty result. See
    :func:`fit_quality_model` for the handling of null, duplicate and missing labels.
    """
    statistics = materialize(compute_rule_statistics(docs))
    model = fit_quality_model(statistics, labels, max_examples)
    scored = statistics.withColumns(
        {"base_failed": _fails_base_rules(), "anomaly_score": model.anomaly_score()}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= model.threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the rows that pass :func:`classify_quality`, preserving all columns and duplicate rows."""
    accepted = classify_quality(docs, labels, max_examples).filter("kept")
    return filter_by_row_keys(docs, materialize(accepted.select("row_key")))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    false_rejection_cost: float = FALSE_REJECTION_COST,
) -> QualityModel:
    """Train the forest on at most ``max_examples`` good rows, and tune its threshold on all labelled rows.

    Only rows that pass the base rules are used. A ``quality`` of 0 means low quality and 1 means good. Null
    labels are ignored, and an id with multiple labels uses the lowest. With fewer than two good rows, or no
    low-quality rows to calibrate against, the model rejects nothing.
    """
    labels_by_doc = labels.filter(F.isnotnull("quality")).groupBy("doc_id")
    doc_labels = materialize(labels_by_doc.agg((F.min("quality") > 0).alias("is_good")))
    labelled = materialize(
        lookup_join(
            statistics.filter(~_fails_base_rules()), doc_labels, "doc_id", "inner"
        )
    )
    examples = (
        hash_sample(labelled.filter("is_good"), max_examples, "row_key")
        .select(_features())
        .collect()
    )
    if len(examples) < 2:
        return QualityModel()
    forest = IsolationForest(
        np.array([example[0] for example in examples]), _THRESHOLD_MARGIN
    )
    scored = labelled.select(
        QualityModel(forest).anomaly_score().alias("score"), "is_good"
    )
    gain = F.sum(F.when(F.col("is_good"), -false_rejection_cost).otherwise(1.0))
    return QualityModel(
        forest, find_best_threshold(dict(scored.groupBy("score").agg(gain).collect()))
    )


def find_best_threshold(gain_by_score: dict[float, float]) -> float:
    """Return the threshold that maximises total gain, given the gain from rejecting the rows at each score.

    The threshold is the midpoint of the highest accepted and lowest rejected scores. Ties resolve to the
    highest threshold, and 1 is returned if none has a positive gain. The lowest score is never rejected.
    """
    threshold = 1.0
    best_gain = 0.0
    cumulative_gain = 0.0
    scores = sorted(gain_by_score, reverse=True)
    for rejected_score, accepted_score in zip(scores, scores[1:]):
        cumulative_gain += gain_by_score[rejected_score]
        if cumulative_gain > best_gain and not math.isclose(cumulative_gain, best_gain):
            threshold = (rejected_score + accepted_score) / 2
            best_gain = cumulative_gain
    return threshold


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _features() -> Column:
    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return F.array(
        ratio("word_chars") / 10,
        ratio("n_symbols"),
        ratio("n_dup_lines", "n_lines"),
        ratio("n_repeat_words"),
        ratio("n_top_word"),
        ratio("n_upper_words"),
        ratio("n_letterless_words"),
        ratio("n_marks", "word_chars"),
    )
