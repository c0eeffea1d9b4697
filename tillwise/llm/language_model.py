"""Text scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is a weighted sum of its relative frequencies given the previous n - 1, ..., 1 and 0
tokens, and a uniform distribution over the vocabulary plus one unknown token. The weights depend on a *bucket*:
the count of each of those contexts, binned by powers of four. See Jelinek and Mercer, "Interpolated estimation
of Markov source parameters from sparse data" (1980).

The weights must be fitted on text that is excluded from the counts. Each training document is therefore left
out in turn and predicted from the rest, and expectation-maximisation (EM) maximises the leave-one-out likelihood.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.columns import is_true, total
from tillwise.llm.documents import text_or_empty
from tillwise.llm.ngram_counts import BLOCK_BYTES, Block, iter_blocks, count_ngrams
from tillwise.llm.tally import MAX_FAN_OUT
from tillwise.sources.workspace import cached, materialize

NGRAM_ORDER = 3
MAX_NGRAM_ORDER = 5
BASELINE_PSEUDO_COUNT = 0.1

_EM_ITERATIONS = 500
_EM_TOLERANCE = 1e-7
# Buckets and patterns each pack one small integer per n-gram order into bit fields of this width.
_FIELD_BITS = 6
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, deleted_score double"
)

_Weights = dict[int, list[float]]


@dataclass(frozen=True)
class _CorpusStats:
    """The n-gram order and the size of the training corpus."""

    order: int
    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        return 1 / (self.vocabulary + 1)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = NGRAM_ORDER,
    block_bytes: int = BLOCK_BYTES,
    fan: int = MAX_FAN_OUT,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) with a model trained on the rows not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``,
    ``score`` (the text's log10 probability) and ``base_score`` (the same under a smoothed unigram model).
    Held-out rows affect neither counts nor weights. Scores of training rows are biased upwards, so rank a
    whole corpus by ``deleted_score``, the leave-one-out score that excludes each row's own counts.

    Null or empty text is treated as just the end token, and long texts are not truncated. A null ``held_out``
    is treated as false. Rows with null or duplicate IDs are each counted and scored. With no training rows,
    all scores are 0. Empty input returns an empty result.
    """
    if not 1 <= order <= MAX_NGRAM_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_NGRAM_ORDER}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_true(held_out).alias("held_out"),
        text_or_empty().alias("text"),
    )
    # Partitions that do not fit in memory are recomputed from the shuffle output to avoid storing them twice.
    with cached(
        count_ngrams(texts, order, block_bytes, fan), StorageLevel.MEMORY_ONLY
    ) as ngram_counts:
        sizes = _map_blocks(
            ngram_counts,
            _compute_training_size,
            "documents long, tokens long, vocabulary double",
        )
        corpus = _CorpusStats(
            order, *map(round, sizes.agg(*map(total, sizes.columns)).first())
        )
        weights = _fit_interpolation_weights(ngram_counts, corpus)
        return materialize(
            _map_blocks(
                ngram_counts,
                partial(_score_block, corpus=corpus, weights=weights),
                _SCORES_SCHEMA,
            )
        )


def fit_mixture_weights(
    probabilities: np.ndarray, token_counts: np.ndarray, is_usable: np.ndarray
) -> np.ndarray:
    """Fit mixture weights with EM, given each pattern's token count and per-component probabilities.

    Applies add-one smoothing to the usable components so that none of them gets zero weight.
    """
    weights = is_usable / is_usable.sum()
    for _ in range(_EM_ITERATIONS):
        expected_counts = (
            weights * (token_counts / (probabilities @ weights) @ probabilities)
            + is_usable
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _map_blocks(
    ngram_counts: DataFrame, block_fn: Callable[[Block], dict[str, ArrayLike]], ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return ngram_counts.mapInArrow(
        lambda batches: (
            pa.record_batch(block_fn(block), schema=schema)
            for block in iter_blocks(batches)
        ),
        ddl,
    )


def _compute_training_size(block: Block) -> dict[str, list]:
    """Return the block's contribution to the training document, token and vocabulary counts.

    Each of a token's c occurrences adds 1 / c, so the sum over all blocks is the number of distinct tokens.
    """
    counts = block.counts(1)[block.is_training]
    num_documents = block.row["held_out"].count(False)
    return {
        "documents": [num_documents],
        "tokens": [len(counts)],
        "vocabulary": [np.sum(1 / counts)],
    }


def _estimate_frequencies(
    block: Block, corpus: _CorpusStats, deleted: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and relative frequencies, excluding its own document's counts if ``deleted``."""
    is_left_out = block.is_training & deleted
    context_counts = corpus.tokens - is_left_out * np.repeat(
        block.lengths, block.lengths
    )
    buckets = (context_counts > 0).astype(np.int32)
    frequencies = []
    for n in range(1, corpus.order + 1):
        counts = (
            block.counts(n) - is_left_out * block.own_counts(n)
            if deleted
            else block.counts(n)
        )
        frequencies.append(counts / np.maximum(context_counts, 1))
        if n < corpus.order:
            context_counts = np.roll(counts, 1)
            context_counts[block.starts] = corpus.documents - is_left_out[block.starts]
            buckets |= (np.frexp(context_counts)[1] + 1) // 2 << _FIELD_BITS * n
    return buckets, frequencies


def _count_leave_one_out_patterns(
    block: Block, corpus: _CorpusStats
) -> dict[str, np.ndarray]:
    """Count training tokens by bucket and pattern (their relative frequencies rounded to powers of two).

    These counts are sufficient to fit the weights, and the number of distinct patterns is bounded.
    """
    buckets, frequencies = _estimate_frequencies(block, corpus, deleted=True)
    packed_keys = buckets.astype(np.int64) << 32
    for n, frequency in enumerate(frequencies):
        neg_log2 = 1 - np.frexp(frequency * np.sqrt(2))[1]
        packed_keys |= np.where(frequency > 0, neg_log2 + 1, 0) << _FIELD_BITS * n
    packed_keys, token_counts = np.unique(
        packed_keys[block.is_training], return_counts=True
    )
    return {
        "bucket": packed_keys >> 32,
        "pattern": packed_keys & 0xFFFFFFFF,
        "tokens": token_counts,
    }


def _fit_interpolation_weights(
    ngram_counts: DataFrame, corpus: _CorpusStats
) -> _Weights:
    def fit_bucket(patterns: pd.DataFrame) -> pd.DataFrame:
        patterns = patterns.sort_values("pattern")
        bucket = patterns["bucket"].iloc[0]
        levels = _fields(patterns["pattern"].to_numpy()[:, None], corpus.order)
        frequencies = np.where(levels > 0, 0.5 ** (levels - 1), 0)
        probabilities = np.insert(frequencies, 0, corpus.uniform, axis=1)
        weights = fit_mixture_weights(
            probabilities,
            patterns["tokens"].to_numpy(),
            _get_usable_component_mask(bucket, corpus),
        )
        return pd.DataFrame({"bucket": [bucket], "weights": [weights]})

    partial_counts = _map_blocks(
        ngram_counts,
        partial(_count_leave_one_out_patterns, corpus=corpus),
        "bucket long, pattern long, tokens long",
    )
    pattern_counts = partial_counts.groupBy("bucket", "pattern").agg(
        F.sum("tokens").alias("tokens")
    )
    bucket_weights = pattern_counts.groupBy("bucket").applyInPandas(
        fit_bucket, "bucket long, weights array<double>"
    )
    return dict(bucket_weights.collect())


def _compute_token_probabilities(
    block: Block, corpus: _CorpusStats, weights: _Weights, deleted: bool
) -> np.ndarray:
    """Return each token's probability. Buckets unseen in training weight their usable components equally."""

    def get_bucket_weights(bucket: int) -> ArrayLike:
        is_usable = _get_usable_component_mask(bucket, corpus)
        return weights.get(bucket, is_usable / is_usable.sum())

    buckets, frequencies = _estimate_frequencies(block, corpus, deleted)
    codes, unique_buckets = pd.factorize(buckets)
    weight_matrix = np.array([get_bucket_weights(bucket) for bucket in unique_buckets])
    return sum(
        column[codes] * component
        for column, component in zip(weight_matrix.T, [corpus.uniform, *frequencies])
    )


def _score_block(
    block: Block, corpus: _CorpusStats, weights: _Weights
) -> dict[str, ArrayLike]:
    def sum_log10_by_document(probabilities: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.log10(probabilities), block.starts)

    counts = block.counts(1)
    smoothed_total = corpus.tokens + BASELINE_PSEUDO_COUNT * (corpus.vocabulary + 1)
    return {
        "doc_id": block.row["doc_id"],
        "held_out": block.row["held_out"],
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(counts > 0, block.starts),
        "train_tokens": np.full(len(block.lengths), corpus.tokens),
        "base_score": sum_log10_by_document(
            (counts + BASELINE_PSEUDO_COUNT) / smoothed_total
        ),
        "score": sum_log10_by_document(
            _compute_token_probabilities(block, corpus, weights, deleted=False)
        ),
        "deleted_score": sum_log10_by_document(
            _compute_token_probabilities(block, corpus, weights, deleted=True)
        ),
    }


def _get_usable_component_mask(bucket: int, corpus: _CorpusStats) -> np.ndarray:
    """Return a mask of usable components: the uniform one, plus each order whose context was seen in training."""
    return np.append(True, _fields(bucket, corpus.order) > 0)


def _fields(packed: ArrayLike, order: int) -> np.ndarray:
    return packed >> _FIELD_BITS * np.arange(order) & 2**_FIELD_BITS - 1
