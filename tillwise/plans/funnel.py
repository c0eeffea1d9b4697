"""Web session funnels and conversion rates by weekday and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.clock import elapsed_seconds, month_start
from tillwise.functions.ratios import ratio
from tillwise.operators.aggregates import min_struct
from tillwise.operators.joins import skew_join
from tillwise.operators.percentiles import percentile
from tillwise.operators.ranking import with_position
from tillwise.operators.reshape import fill_grid, report_total
from tillwise.shop import Shop, ShopData
from tillwise.sources.schemas import FUNNEL_STAGES
from tillwise.sources.workspace import materialize

MIN_SESSIONS_FOR_RATE = 30


def reached_stage(stage: str) -> Column:
    """Build an aggregate that checks whether any event has type ``stage``."""
    return F.bool_or(F.col("event_type") == stage)


def session_funnel(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count sessions that reach view, cart and purchase in any order, and those that buy without a cart.

    Returns one row for the full event log. The lowest conversion rate shows whether product pages or
    checkout need work. Stages are counted independently, so a rate can exceed 1.
    """
    events = Shop.of(spark, data).events()
    sessions = events.groupBy("session_id").agg(
        *[reached_stage(stage).alias(stage) for stage in FUNNEL_STAGES]
    )
    transitions = [("view", "cart"), ("cart", "purchase"), ("view", "purchase")]
    return sessions.agg(
        F.count("*").alias("sessions"),
        *[F.count_if(stage).alias(f"{stage}_sessions") for stage in FUNNEL_STAGES],
        *[
            ratio(F.count_if(end), F.count_if(start)).alias(f"{start}_to_{end}")
            for start, end in transitions
        ],
        F.count_if(F.col("purchase") & ~F.col("cart")).alias("direct_sessions"),
    )


def weekday_hour_conversion(
    spark: SparkSession, data: ShopData, min_sessions: int = MIN_SESSIONS_FOR_RATE
) -> DataFrame:
    """Compute session counts and conversion rates by start weekday (0 is Monday) and hour, for ad scheduling.

    Returns 168 rows. The top traffic hour and top conversion hour are both flagged, since they often differ.
    The rate is null for cells with fewer than ``min_sessions`` sessions, because it would be mostly noise.
    """
    events = Shop.of(spark, data).events()
    sessions = events.groupBy("session_id").agg(
        F.min("event_time").alias("start"), reached_stage("purchase").alias("converted")
    )
    counts = sessions.groupBy(
        F.weekday("start").alias("weekday"), F.hour("start").alias("hour")
    ).agg(F.count("*").alias("sessions"), F.count_if("converted").alias("converted"))
    conversion_grid = fill_grid(
        counts, ["sessions", "converted"], weekday=range(7), hour=range(24)
    ).select(
        "weekday",
        "hour",
        "sessions",
        F.when(F.col("sessions") >= min_sessions, ratio("converted", "sessions")).alias(
            "conversion_rate"
        ),
        report_total("sessions", "hour").alias("hour_sessions"),
        ratio(
            report_total("converted", "hour"), report_total("sessions", "hour")
        ).alias("hour_conversion_rate"),
    )
    return conversion_grid.withColumns(
        {
            "is_top_traffic_hour": _is_top_hour("hour_sessions"),
            "is_top_conversion_hour": _is_top_hour("hour_conversion_rate"),
        }
    )


def ordered_session_funnel(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count sessions that progress through view, cart and purchase in order, by session start month.

    ``median_seconds`` is the exact median time from first view to purchase. Each stage is a min aggregate
    over the events after the previous stage, which avoids sorting or collecting a session's events.
    """
    events = Shop.of(spark, data).events()
    sessions = materialize(
        events.groupBy("session_id").agg(
            month_start(F.min("event_time")).alias("month"),
            min_struct(
                "event_time", "log_id", where=F.col("event_type") == "view"
            ).alias("step"),
        )
    )
    viewed = sessions.dropna(subset=["step"]).withColumn(
        "view_time", F.col("step.event_time")
    )
    carted = materialize(_advance_to_stage(viewed, events, "cart"))
    purchased = _advance_to_stage(carted, events, "purchase").select(
        "month",
        "session_id",
        elapsed_seconds("view_time", "step.event_time").alias("seconds"),
    )

    session_counts = sessions.groupBy("month").agg(
        F.count("*").alias("sessions"), F.count("step").alias("viewed")
    )
    cart_counts = carted.groupBy("month").agg(F.count("*").alias("carted"))
    durations = with_position(purchased, ["seconds", "session_id"], within=["month"])
    purchase_stats = durations.groupBy("month").agg(
        F.count("*").alias("purchased"),
        percentile("seconds", 50).cast("double").alias("median_seconds"),
    )
    monthly_funnel = session_counts.join(cart_counts, "month", "left").join(
        purchase_stats, "month", "left"
    )
    return monthly_funnel.fillna(0, ["carted", "purchased"])


def _advance_to_stage(sessions: DataFrame, events: DataFrame, stage: str) -> DataFrame:
    """Advance each session's ``step`` to its next ``stage`` event, dropping sessions that have none."""
    stage_events = events.filter(F.col("event_type") == stage).select(
        "session_id", "event_time", "log_id"
    )
    candidates = skew_join(stage_events, sessions, ["session_id"])
    subsequent_events = candidates.filter(
        F.struct("event_time", "log_id") > F.col("step")
    )
    return subsequent_events.groupBy("session_id", "month", "view_time").agg(
        min_struct("event_time", "log_id").alias("step")
    )


def _is_top_hour(measure: str) -> Column:
    top_hour = F.first("hour").over(Window.orderBy(F.desc(measure), "hour"))
    return (F.col("hour") == top_hour) & (F.col("hour_sessions") > 0)
