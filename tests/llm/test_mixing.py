"""Tests for source mixing: targets, sample sizes and inclusion probabilities."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, run_sql, extract_words
from tillwise.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from tillwise.llm.queries import source_mix


def weights(spark, source_weights: dict):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def compute_redistributed_targets(sizes: Counter, source_weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in source_weights.items()
            if source not in capped
        }
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sampled_size_is_close_to_target_for_every_source(spark, sample_dir):
    rows = run_sql(
        sample_dir, "documents", "SELECT doc_id, text, source FROM documents"
    )
    source_by_doc = {}
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        source_by_doc[doc_id] = source
        sizes[source] += len(extract_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(extract_words(text)))
    targets = compute_redistributed_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1])))
    )
    plan_df = source_mix(spark, sample_dir)
    expected = [
        (i, len(extract_words(text)), sizes[source], float(targets[source]))
        for i, text, source in rows
    ]
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert "Python" not in get_physical_plan(plan_df)
    for row in plan_df.collect():
        assert (
            row.taken == row.copies * row.size
            and 0 <= row.copies - row.target // row.source_size <= 1
        )
        sampled_sizes[source_by_doc[row.doc_id]] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "￦", "b", "a", "B", "", "a"]
    docs = documents(spark, [(1, "x", source) for source in sources])
    expected = zip(["", "B", "a", "b", "￦", "😀", None], cycle([5, 2, 1]))
    assert_same_rows(assign_cyclic_weights(docs, [5, 2, 1]), expected)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 1, "small": 12, None: 77, "unweighted": 10, "blank": 0}
    rows = [(None, "w " * size, source) for source, size in sizes.items()]
    weights_df = weights(
        spark, {"tiny": 5, "small": 2, None: 1, "blank": 2, "absent": 9}
    )
    plan_df = plan_mix(documents(spark, rows), weights_df)
    expected = [(1, 3.0, 3), (12, 36.0, 36), (77, 61.0, 77), (10, 0.0, 0), (0, 0.0, 0)]
    assert_same_rows(plan_df.select("size", "target", "taken"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_source_gets_fixed_size_sample_with_planned_inclusion_probabilities(
    spark,
):
    docs = documents(spark, [(doc_id, "tied in size") for doc_id in range(6000)])
    preference = (F.col("doc_id") % 2).cast("double")
    plan_df = plan_mix(
        docs, weights(spark, {"web": 1}), budget_share=1.4, preference=preference
    )
    groups = (
        plan_df.groupBy("inclusion")
        .agg(F.sum(F.col("copies") - 1))
        .orderBy("inclusion")
        .collect()
    )
    assert [inclusion_prob for inclusion_prob, _ in groups] == pytest.approx(
        [0.28, 0.52]
    )
    assert [n_sampled / 3000 for _, n_sampled in groups] == pytest.approx(
        [0.28, 0.52], abs=0.02
    )
    assert sum(n_sampled for _, n_sampled in groups) == 2400


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        [(doc_id, "w " * rng.randrange(90), rng.choice("ab")) for doc_id in range(300)],
    )
    weights_df = weights(spark, {"a": 3, "b": 1})
    baseline = sorted(plan_mix(docs, weights_df).collect())
    assert baseline == sorted(plan_mix(docs.repartition(7), weights_df).collect())
    assert baseline != sorted(plan_mix(docs, weights_df, seed=1).collect())


def test_apply_mix_upsamples_edge_case_rows_as_planned(spark):
    long_text = "word " * 300_000
    rows = [(1, "a b", "x"), (1, "a b", "x"), (1, "a b", None), (None, long_text, None)]
    rows += [(2, None, "x"), (3, "", "x")]
    docs = documents(spark, rows)
    mixed_df = apply_mix(
        docs,
        plan_mix(docs, weights(spark, {"x": 1, None: 1}), budget_share=5, max_copies=2),
    )
    assert mixed_df.dtypes == docs.dtypes
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows[:4] * 2)


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).isEmpty()
