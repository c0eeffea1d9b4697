"""Compare every report and job with its SQL definition on sample, edge-case and empty datasets."""

import pytest

from tests.compare import assert_matches_definition
from tests.side_by_side import run_cases_concurrently
from tillwise import Shop
from tillwise.catalog import discover_reports
from tillwise.definitions import load_sql_definitions

REPORTS = discover_reports()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {
        "sample_dir": sample_dir,
        "awkward_dir": awkward_dir,
        "empty_dir": empty_dir,
    }

    def compare(dataset: str, name: str) -> None:
        assert_matches_definition(
            REPORTS[name](spark, data_dirs[dataset]), name, data_dirs[dataset]
        )

    return run_cases_concurrently(request, spark, compare)


@pytest.mark.parametrize("name", load_sql_definitions())
@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_report_matches_its_definition(request, comparisons, dataset, name):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize(
    "name",
    [
        "category_pair_lift",
        "category_portfolio_matrix",
        "cohort_quality_comparison",
        "customer_profile_mart",
        "customer_sales_lines",
        "discount_band_profit",
        "frequent_product_bundles",
        "ledger_loss_report",
        "order_export_upsert",
        "ordered_session_funnel",
        "product_affinity_groups",
        "product_bundle_candidates",
        "product_interest_vs_revenue",
        "return_experience_effect",
        "revenue_restatement",
        "second_purchase_conversion",
        "source_quality_checks",
        "stream_cart_reminders",
        "stream_four_week_revenue",
        "web_log_identity_stitching",
    ],
)
def test_hot_key_handling_preserves_results(spark, awkward_dir, as_if_large, name):
    assert_matches_definition(REPORTS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["csv_revenue_close", "revenue_restatement", "stream_four_week_revenue"]
)
def test_ledger_backed_shop_still_cleans_new_records(spark, awkward_dir, name):
    ledger_shop = Shop(spark, awkward_dir).cleaned_once()
    assert_matches_definition(REPORTS[name](spark, ledger_shop), name, awkward_dir)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - load_sql_definitions().keys()))
def test_report_without_definition_runs_on_empty_input(spark, empty_dir, name):
    REPORTS[name](spark, empty_dir).collect()
