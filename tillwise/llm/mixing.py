"""Mix sources to target weights using Pareto order sampling.

A source with a sampling rate of 2.4 contributes two guaranteed copies of every document. The remaining 0.4
is sampled without replacement: documents are ranked by their random odds divided by their inclusion odds,
and the first k are selected, for a sample size k fixed in advance. See Rosén, "On sampling with probability
proportional to size" (Journal of Statistical Planning and Inference, 1997).

Sample sizes are measured in documents, but targets in words. Each source is therefore stratified by document
length and each stratum is sampled separately, which keeps the sampled word count close to the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.llm.documents import WORD_PATTERN, row_key, resample_rows, text_or_empty
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_position
from tillwise.sources.workspace import materialize

# Word count at which the default preference is 0.5; longer documents score higher.
TYPICAL_WORDS = 500

_MIN_PROBABILITY = 1e-12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies to sample of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    The budget, ``budget_share`` of the total word count, is allocated to sources by ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_copies`` times its word count, and the excess is redistributed
    to the others by weight. ``preference``, from 0 to 1, controls which documents in a source are more likely
    to get the extra copy. It may be a quality score; null counts as 0.5, and the default favours longer
    documents.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``,
    the words ``taken``, ``copies``, the ``inclusion`` probability of the extra copy, and ``row_key``.

    A null source is treated as its own source. Sources without a positive weight and texts without words
    are never sampled. Rows with null or duplicate ids are all eligible. Sampling is deterministic given the
    rows and the seed, with ties broken by ``row_key``. Empty input returns an empty plan.
    """
    doc_sizes = materialize(_compute_document_sizes(docs, preference))
    sources = _with_targets(
        materialize(_aggregate_sources(doc_sizes, weights)), budget_share, max_copies
    )
    expected_copies = _with_expected_copies(
        lookup_join(doc_sizes, sources, "source_key")
    )
    sample_sizes = materialize(_compute_sample_sizes(expected_copies))
    ranked = _with_pareto_rank(
        lookup_join(expected_copies, sample_sizes, "stratum"), seed
    )
    is_sampled = F.col("rank") <= F.col("sample_size")
    copies = F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("long")
    ).otherwise(0)
    return ranked.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "inclusion",
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` to the copy counts in ``plan``, preserving all columns."""
    copy_counts = plan.groupBy("row_key").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return resample_rows(docs, row_key(_source_key()), copy_counts)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    source_names = docs.select(F.col("source").cast("string")).distinct()
    sources = with_position(source_names, [F.asc_nulls_last("source")])
    pattern_idx = ((F.col("position") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(pattern)), pattern_idx).alias("weight")
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reproducible across runs."""
    return F.sum(value.cast("decimal(28, 9)")).cast("double")


def _compute_document_sizes(docs: DataFrame, preference: Column | None) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    explicit_preference = (
        F.lit(None) if preference is None else F.coalesce(preference, F.lit(0.5))
    )
    doc_sizes = docs.select(
        "doc_id",
        row_key(_source_key()).alias("row_key"),
        _source_key().alias("source_key"),
        word_count.alias("size"),
        explicit_preference.cast("double").alias("preference"),
    )
    default_preference = F.col("size") / (F.col("size") + TYPICAL_WORDS)
    return doc_sizes.withColumn(
        "preference", _clamp(F.coalesce("preference", default_preference), 0.0, 1.0)
    )


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    mean_preference = F.try_divide(
        _deterministic_sum(F.col("size") * F.col("preference")), F.sum("size")
    )
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.coalesce(mean_preference, F.lit(0.0)).alias("mean_preference"),
    )
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    return sources.join(source_weights, "source_key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_copies
    budget = budget_share * sources.agg(total("source_size")).first()[0]
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= capacity)
        capped_words, uncapped_weight = sources.agg(
            total(capacity, is_capped), total(weight, ~is_capped)
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _with_expected_copies(df: DataFrame) -> DataFrame:
    """Split each document's expected copies into ``certain`` copies and an ``inclusion`` probability.

    Probabilities are biased towards documents with a higher preference. They stay between 0 and 1, and their
    word-weighted mean per source equals ``fraction``, the fractional part of the source's sampling rate.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    size_bucket = F.coalesce(F.floor(F.log2("size")), F.lit(-1))
    return df.withColumns(
        {
            "certain": F.floor(rate),
            "fraction": fraction,
            "inclusion": fraction
            * (1 + (1 - fraction) * (F.col("preference") - F.col("mean_preference"))),
            "stratum": F.concat(size_bucket.cast("string"), "source_key"),
        }
    )


def _compute_sample_sizes(expected_copies: DataFrame) -> DataFrame:
    """Return the ``documents`` count and ``sample_size`` of each stratum.

    Sample sizes are rounded in descending order of document length, and the rounding error in words is
    carried over to the next stratum. A source has at most one stratum per power of two.
    """
    strata = (
        expected_copies.filter(F.col("size") > 0)
        .groupBy("source_key", "stratum")
        .agg(
            (F.sum("size") / F.count("*")).alias("mean_size"),
            _deterministic_sum(F.col("inclusion") * F.col("size")).alias("words"),
            F.count("*").alias("documents"),
        )
    )

    def round_with_carry(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["words"]
        sample_size = _clamp(
            F.round(target_words / stratum["mean_size"]).cast("long"),
            0,
            stratum["documents"],
        )
        carry = target_words - sample_size * stratum["mean_size"]
        return F.struct(
            carry.alias("owed"),
            F.array_append(acc["sizes"], sample_size).alias("sizes"),
        )

    strata_list = F.collect_list(F.struct("mean_size", "words", "documents", "stratum"))
    sources = strata.groupBy("source_key").agg(
        F.sort_array(strata_list, asc=False).alias("strata")
    )
    initial_acc = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed: double, sizes: array<long>>"
    )
    sample_sizes = F.aggregate("strata", initial_acc, round_with_carry)["sizes"]
    exploded = sources.select(
        F.inline(F.arrays_zip("strata.stratum", "strata.documents", sample_sizes))
    )
    return exploded.toDF("stratum", "documents", "sample_size")


def _with_pareto_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``rank`` within its stratum, ordered by random odds divided by inclusion odds.

    To avoid sorting a whole stratum in one task, its n rows are range-bucketed into about sqrt(n) bands by
    ranking value. Rows are numbered within each band, then offset by the row count of all preceding bands.
    """
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 12) + 0.5
    ) / float(2**52)
    scored = df.withColumn("pareto", _odds(uniform_draw) / _odds(F.col("inclusion")))
    scaled_pareto = F.col("pareto") * _odds(F.col("fraction"))
    band = F.floor(F.sqrt("documents") * (1 - 1 / (1 + scaled_pareto)))
    # Rows without words are never sampled, so they can go in any band.
    banded = materialize(
        scored.withColumn("band", F.coalesce(band, F.floor(uniform_draw * 2**16)))
    )

    band_window = Window.partitionBy("stratum").orderBy("band")
    bands = banded.groupBy("stratum", "band").count()
    offsets = bands.select(
        "stratum",
        "band",
        (F.sum("count").over(band_window) - F.col("count")).alias("before"),
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy("stratum", "band").orderBy("pareto", "row_key")
    )
    return banded.join(offsets, ["stratum", "band"]).withColumn(
        "rank", F.col("before") + rank_in_band
    )


def _odds(probability: Column) -> Column:
    clamped = _clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return clamped / (1 - clamped)


def _clamp(value: Column, low: float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
