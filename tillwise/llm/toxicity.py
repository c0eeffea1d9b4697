"""Toxicity scoring that is robust to obfuscated spelling.

Texts are normalized by :mod:`tillwise.llm.deobfuscation` and then scored by a noisy-OR model. Each feature
(a word or word prefix, stored in the ``cue`` column) independently makes a text toxic with some probability,
and a text is non-toxic only if none of its features does. An insult therefore has the same weight regardless
of text length. Repetition is a separate feature, since some words are benign once but abusive when repeated.
"""

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.llm.batches import map_texts
from tillwise.llm.deobfuscation import (
    SLICE_BYTES,
    CharacterModel,
    fit_character_model,
    deobfuscate,
)
from tillwise.llm.documents import row_key
from tillwise.operators.joins import semi_join, lookup_join
from tillwise.operators.sizes import fits_broadcast
from tillwise.sources.workspace import materialize

MAX_FEATURES = 5_000
STEM_LENGTH = 5
REPEAT_SUFFIX = "+"

# Evidence is the log-likelihood ratio against the null hypothesis that a feature is independent of the label.
# Features below the minimum (p = 0.001) are dropped. At the midpoint, a feature is equally likely to be real
# or a false positive, given the number of words tested.
_MIN_EVIDENCE = 5.4
_EVIDENCE_MIDPOINT = 10.0
_EM_ITERATIONS = 100
_SKETCH_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model.

    ``chances`` maps each feature to its probability of making a text toxic. ``leak`` is the probability that
    a text with no features is toxic.

    Every feature starts with a space, and whole-word features also end with one. ``REPEAT_SUFFIX`` is
    appended if the term must occur at least twice.
    """

    spelling: CharacterModel
    chances: dict[str, float]
    leak: float

    def scores(self, texts: list[str]) -> list[float]:
        if not self.chances:
            return [self.leak] * len(texts)
        automaton = ahocorasick.Automaton()
        for feature in self.chances:
            automaton.add_word(
                feature.removesuffix(REPEAT_SUFFIX), feature.removesuffix(REPEAT_SUFFIX)
            )
        automaton.make_automaton()
        scores = []
        for text in _normalize_texts(texts, self.spelling):
            features = _extract_features(
                Counter(map(itemgetter(1), automaton.iter(f" {text} ")))
            )
            scores.append(
                1
                - (1 - self.leak)
                * math.prod(1 - self.chances.get(feature, 0) for feature in features)
            )
        return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``docs`` (``doc_id``, ``text``).

    The score depends only on the full text, so null or duplicate ids need no special handling.
    Null and empty texts get the model's minimum score. Empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> dict[str, list[float]]:
        return {"score": model.scores(texts.to_pylist())}

    return map_texts(
        docs.select("doc_id", "text"), score_batch, "score double", SLICE_BYTES
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_features: int = MAX_FEATURES
) -> ToxicityModel:
    """Fit the character model and the top ``max_features`` features on all labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and an id with multiple labels
    takes the maximum. Unless both classes are present, the model has no features and gives a constant score.
    """
    doc_labels = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
    )
    labelled_docs = lookup_join(
        docs.select("doc_id", "text"), materialize(doc_labels), "doc_id", "inner"
    )
    char_model = fit_character_model(labelled_docs)
    examples = _deduplicate_examples(labelled_docs, char_model)
    num_texts, num_toxic = examples.agg(F.count("*"), F.count_if("is_toxic")).first()
    if num_toxic in (0, num_texts):
        return ToxicityModel(char_model, {}, (num_toxic + 0.5) / (num_texts + 1))

    occurrences = examples.select("row_key", "is_toxic", F.explode("cues").alias("cue"))
    features = materialize(
        _select_top_features(occurrences, num_toxic / num_texts, max_features)
    )
    toxic_sets = materialize(
        _count_feature_sets(occurrences.filter("is_toxic"), features)
    )
    feature_probs, leak = _fit_noisy_or(
        features.toArrow().sort_by("number"), toxic_sets, num_texts, num_toxic
    )
    return ToxicityModel(char_model, feature_probs, leak)


def _deduplicate_examples(
    labelled_docs: DataFrame, char_model: CharacterModel
) -> DataFrame:
    """Extract each text's candidate features into ``cues`` and drop near-duplicate texts.

    Near-duplicates would make all their words look predictive. They are detected with a bottom-k MinHash
    sketch, since they usually share their smallest word hashes.
    """

    def featurize_batch(texts: pa.Array) -> dict[str, list]:
        features, sketches = [], []
        for text in _normalize_texts(texts.to_pylist(), char_model):
            word_counts = Counter(text.split())
            features.append(",".join(_extract_features(_count_terms(word_counts))))
            sketches.append(
                heapq.nsmallest(
                    _SKETCH_WORDS, map(zlib.crc32, map(str.encode, word_counts))
                )
            )
        return {"cues": features, "sketch": sketches}

    keyed_docs = labelled_docs.select(row_key().alias("row_key"), "is_toxic", "text")
    examples = materialize(
        map_texts(
            keyed_docs, featurize_batch, "cues string, sketch array<long>", SLICE_BYTES
        )
    )
    canonical_keys = examples.groupBy("sketch", "is_toxic").agg(
        F.min("row_key").alias("row_key")
    )
    deduplicated = semi_join(examples, materialize(canonical_keys), "row_key")
    return deduplicated.withColumn("cues", F.split(F.nullif("cues", F.lit("")), ","))


def _normalize_texts(texts: list[str], char_model: CharacterModel) -> list[str]:
    """Deobfuscate the texts and replace non-letter characters with spaces."""
    deobfuscated = pa.array(deobfuscate(texts, char_model), pa.string())
    return pc.replace_substring_regex(deobfuscated, r"[^\pL\pM ]+", " ").to_pylist()


def _count_terms(word_counts: Counter[str]) -> dict[str, int]:
    """Count the occurrences of each word and word prefix."""
    term_counts = {f" {word} ": count for word, count in word_counts.items()}
    for word, count in word_counts.items():
        if len(word) >= STEM_LENGTH:
            stem = f" {word[:STEM_LENGTH]}"
            term_counts[stem] = term_counts.get(stem, 0) + count
    return term_counts


def _extract_features(term_counts: dict[str, int]) -> list[str]:
    return [
        *term_counts,
        *(term + REPEAT_SUFFIX for term, count in term_counts.items() if count > 1),
    ]


def _select_top_features(
    occurrences: DataFrame, toxic_rate: float, max_features: int
) -> DataFrame:
    counts = occurrences.groupBy("cue").agg(
        F.count("*").alias("texts"), F.count_if("is_toxic").alias("toxic")
    )
    text_count = F.col("texts")
    toxic_count = F.col("toxic")

    def log_ratio(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / text_count / expected_rate)
        ).otherwise(0.0)

    evidence = log_ratio(toxic_count, toxic_rate) + log_ratio(
        text_count - toxic_count, 1 - toxic_rate
    )
    candidates = counts.filter(toxic_count > text_count * toxic_rate).withColumn(
        "evidence", evidence
    )
    significant = candidates.filter(F.col("evidence") >= _MIN_EVIDENCE)
    top_features = significant.orderBy(F.desc("evidence"), "cue").limit(max_features)
    return top_features.withColumn(
        "number", F.row_number().over(Window.orderBy("cue")) - 1
    )


def _count_feature_sets(occurrences: DataFrame, features: DataFrame) -> DataFrame:
    """Return each distinct feature set as sorted indices (``numbers``) with its text count (``texts``)."""
    matched = lookup_join(occurrences, features.select("cue", "number"), "cue", "inner")
    feature_sets = matched.groupBy("row_key").agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )
    return feature_sets.groupBy("numbers").agg(F.count("*").alias("texts"))


def _fit_noisy_or(
    features: pa.Table, toxic_sets: DataFrame, num_texts: int, num_toxic: int
) -> tuple[dict[str, float], float]:
    """Estimate the feature probabilities and the leak probability by expectation-maximisation.

    Responsibility for each toxic text is split among its features, so a word that merely co-occurs with toxic
    words is explained away. Non-toxic texts contribute only counts. Each feature's prior is one
    pseudo-observation.

    Each iteration runs a Spark job over the feature set counts of the toxic texts, unless they are small
    enough to broadcast, in which case they are collected to the driver once.
    """
    text_counts, toxic_counts, evidence = (
        features[name].to_numpy() for name in ("texts", "toxic", "evidence")
    )
    num_featureless = num_toxic - toxic_sets.agg(total("texts")).first()[0]
    if fits_broadcast(toxic_sets):
        e_step = partial(
            _compute_expected_counts, toxic_sets.orderBy("numbers").toArrow()
        )
    else:
        e_step = partial(_compute_expected_counts_distributed, toxic_sets)
    probs = toxic_counts / (text_counts + 1)
    leak = num_toxic / num_texts / 2
    prior = probs**2 / (1 + np.exp(_EVIDENCE_MIDPOINT - evidence))
    for _ in range(_EM_ITERATIONS):
        expected = e_step(probs, leak)
        probs = (expected[:-1] + prior) / (text_counts + 1)
        leak = (expected[-1] + num_featureless + 0.5) / (num_texts + 1)
    return dict(zip(features["cue"].to_pylist(), probs.tolist())), float(leak)


def _compute_expected_counts(
    sets: pa.Table, chances: np.ndarray, leak: float
) -> np.ndarray:
    """Return the expected number of toxic texts attributed to each feature, with the leak's count last."""
    set_indices = pc.list_parent_indices(sets["numbers"].combine_chunks()).to_numpy()
    feature_indices = pc.list_flatten(sets["numbers"]).to_numpy()
    scores = 1 - (1 - leak) * np.exp(
        np.bincount(set_indices, np.log1p(-chances)[feature_indices], len(sets))
    )
    weights = sets["texts"].to_numpy() / scores
    return np.append(
        chances * np.bincount(feature_indices, weights[set_indices], len(chances)),
        leak * weights.sum(),
    )


def _compute_expected_counts_distributed(
    sets: DataFrame, chances: np.ndarray, leak: float
) -> np.ndarray:
    """Run :func:`_compute_expected_counts` on a DataFrame of any size, collecting only one sum per feature."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(len(chances) + 1)
        for batch in batches:
            expected_counts += _compute_expected_counts(pa.table(batch), chances, leak)
        yield pa.record_batch(
            {"number": np.arange(len(expected_counts)), "blame": expected_counts}
        )

    partial_sums = sets.mapInArrow(aggregate_partition, "number long, blame double")
    sums = partial_sums.groupBy("number").agg(F.sum("blame").alias("blame")).toArrow()
    return np.bincount(
        sums["number"].to_numpy(), sums["blame"].to_numpy(), len(chances) + 1
    )
