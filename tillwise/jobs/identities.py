"""Identity stitching: attribute anonymous events to the customer who signs in during the same session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.ratios import ratio
from tillwise.operators.filling import with_nearest_non_null
from tillwise.operators.skew import split_hot_keys
from tillwise.shop import Shop, ShopData
from tillwise.sources.schemas import WEB_LOGS
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import new_scratch_path


def web_log_identity_stitching(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Write and return the web log with anonymous events attributed to a customer in the same session.

    Returns one row per distinct event. ``resolution`` gives the source of ``resolved_customer_id``, in order
    of precedence: the event's ``own`` customer, the ``next`` identified event (users browse before signing
    in), then the ``previous`` one. Unresolved events stay ``anonymous``. A rerun overwrites the table. The
    share of anonymous events before and after stitching is written alongside it and logged.
    """
    out_dir = out_dir or new_scratch_path(spark, "identities")
    sessions = split_hot_keys(Shop.of(spark, data).raw(WEB_LOGS), "session_id")
    deduplicated = sessions.transform(
        lambda events: events.dropDuplicates(["session_id", "log_id"])
    )
    id_columns = {"own": "customer_id", "next": "next", "previous": "previous"}
    resolution_rules = [
        F.when(F.isnotnull(column), label) for label, column in id_columns.items()
    ]
    resolved = with_nearest_non_null(
        deduplicated, "customer_id", ["event_time", "log_id"]
    ).select(
        *WEB_LOGS.columns,
        F.coalesce(*id_columns.values()).alias("resolved_customer_id"),
        F.coalesce(*resolution_rules, F.lit("anonymous")).alias("resolution"),
    )
    saved_events = StoredTable(spark, f"{out_dir}/resolved_web_logs").write(resolved)

    event_count = F.count("*")
    metrics = saved_events.agg(
        event_count.alias("events"),
        ratio(event_count - F.count("customer_id"), event_count).alias(
            "anonymous_before"
        ),
        ratio(event_count - F.count("resolved_customer_id"), event_count).alias(
            "anonymous_after"
        ),
    )
    saved_metrics = StoredTable(spark, f"{out_dir}/anonymous_shares").write(metrics)
    log_metrics("identity stitching", **saved_metrics.first().asDict())
    return saved_events
