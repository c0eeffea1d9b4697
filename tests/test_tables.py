"""Tests for union, reshape and balancing operators on small tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillwise.checks import with_row_assertion
from tillwise.functions.demographics import AGE_GROUPS
from tillwise.operators import balancing
from tillwise.operators.reshape import fill_combinations
from tillwise.operators.stacking import count_occurrences, union_tables, union_tagged
from tillwise.plans.demographics import age_gender_mix
from tillwise.shop import Shop


@pytest.fixture
def months(spark):
    january = spark.createDataFrame(
        [(1, 10), (2, None), (2, None)], "id int, amount int"
    )
    february = spark.createDataFrame(
        [("web", None, 2), ("app", 30, 3)], "channel string, amount int, id int"
    )
    return {"january": january, "february": february}


@pytest.fixture
def cells(spark):
    rows = [("young", "north", 30, 10), ("young", "south", 10, 10)]
    rows += [("old", "north", 5, 20), ("old", "south", 5, 40)]
    return spark.createDataFrame(
        rows, "age string, city string, sample long, target long"
    )


def test_union_keeps_duplicates_and_fills_missing_columns(months):
    expected = [
        (1, 10, None),
        (2, None, None),
        (2, None, None),
        (2, None, "web"),
        (3, 30, "app"),
    ]
    assert_same_rows(union_tables(months.values()), expected)
    assert_same_rows(
        union_tables(months.values(), common_columns_only=True),
        [row[:2] for row in expected],
    )


def test_filtering_tagged_union_recovers_source_table(months):
    february = union_tagged(months, "month").where(F.col("month") == "february")
    assert_same_rows(february.select(months["february"].columns), months["february"])


def test_count_occurrences_treats_nulls_as_equal(months):
    counts = count_occurrences(
        january=months["january"], february=months["february"].drop("channel")
    )
    assert_same_rows(counts, [(1, 10, 1, 0), (2, None, 2, 1), (3, 30, 0, 1)])


def test_fill_combinations_adds_every_observed_value_to_each_group(spark):
    report = spark.createDataFrame(
        [("app", 9, 1), ("web", 20, 2)], "channel string, hour int, orders int"
    )
    expected = [("app", 9, 1), ("app", 20, None), ("web", 9, None), ("web", 20, 2)]
    assert_same_rows(fill_combinations(report, ["channel"], "hour"), expected)


def test_pivoted_age_gender_mix_matches_crosstab(spark, sample_dir):
    customers = (
        Shop(spark, sample_dir)
        .customers()
        .withColumn("age_group", AGE_GROUPS.label("age"))
    )
    crosstab = customers.dropna(subset=["age_group", "gender"]).crosstab(
        "age_group", "gender"
    )
    pivoted = (
        age_gender_mix(spark, sample_dir)
        .groupBy("age_group")
        .pivot("gender")
        .sum("customers")
    )
    assert_same_rows(pivoted, crosstab)


def test_row_assertion_fails_action_even_if_its_columns_are_unused(spark):
    with pytest.raises(Exception, match="ids must be small"):
        with_row_assertion(spark.range(5), F.col("id") < 4, "ids must be small").count()


def test_raking_converges_to_target_marginals(cells):
    raked = balancing.rake(
        cells, "age", "city", "sample", "target", passes=30
    ).toPandas()
    raked["weighted"] = raked["sample"] * raked["weight"]
    for covariate in ("age", "city"):
        sums = raked.groupby(covariate)[["weighted", "target"]].sum()
        shares = sums / sums.sum()
        assert list(shares["weighted"]) == pytest.approx(list(shares["target"]))


def test_propensity_weights_balance_high_cardinality_covariate(spark):
    row_id = F.col("id")
    columns = [
        row_id % 2,
        F.floor(row_id / 2),
        1 + row_id % 7 + 5 * (row_id % 2),
        1 + row_id % 5,
    ]
    cells = (
        spark.range(220_000).select(columns).toDF("age", "city", "treated", "untreated")
    )
    fitted = balancing.fit_balancing_propensity(
        cells, ["age"], "city", "treated", "untreated"
    ).toPandas()
    fitted["treated"] /= fitted["propensity"]
    fitted["untreated"] /= 1 - fitted["propensity"]
    for covariate in ("age", "city"):
        sums = fitted.groupby(covariate).sum()
        assert (sums["treated"] / sums["untreated"]).between(0.999, 1.001).all()


def test_raking_matches_per_cell_rescaling_with_unmatched_levels(spark, cells):
    unmatched = [
        ("young", "east", 4, 0),
        ("old", "west", 0, 9),
        ("child", "north", 3, 0),
    ]
    cells = cells.union(spark.createDataFrame(unmatched, cells.schema))
    expected = cells.toPandas().assign(weight=1.0)
    for covariate in ["age", "city"] * 3:
        counts = expected["target"], expected["sample"] * expected["weight"]
        target, current = (
            col.groupby(expected[covariate]).transform("sum") / col.sum()
            for col in counts
        )
        expected["weight"] *= (target / current).where(current > 0, 0)
    raked = balancing.rake(cells, "age", "city", "sample", "target", passes=3)
    assert_same_rows(raked, expected.itertuples(index=False))
