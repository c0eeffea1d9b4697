"""Web log ingestion: a deduplicated landing table and an audit of late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.clock import elapsed_seconds
from tillwise.shop import Shop, ShopData, with_event_date
from tillwise.sources.workspace import cached
from tillwise.streaming.arrivals import EVENT_SCHEMA, ArrivalTracker
from tillwise.streaming.backfill import DEFAULT_BATCHES, backfill
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sinks import DatePartitionedTable

ALLOWED_LAG_SECONDS = 3600


def stream_log_landing(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate the web log into a table partitioned by event date and return a daily summary.

    Downstream jobs can read the cleaned events by date; see :class:`LogLanding`.
    """
    return backfill(LogLanding(Shop.of(spark, data), out_dir), batches)


def stream_late_log_audit(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    allowed_lag: int = ALLOWED_LAG_SECONDS,
) -> DataFrame:
    """Quarantine events more than ``allowed_lag`` seconds late and report their impact on daily metrics.

    Returns one row per event date, to help decide when to finalize daily metrics; see :class:`LateLogAudit`.
    """
    return backfill(LateLogAudit(Shop.of(spark, data), out_dir, allowed_lag), batches)


class LogLanding(StreamJob):
    """Stores each event once in ``events``, no matter how late the event or its duplicates arrive."""

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        super().__init__(shop, out_dir)
        self.events = DatePartitionedTable(
            self.table("events", EVENT_SCHEMA, "event_date"), "event_date"
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        return with_event_date(logs)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append_unseen(batch, ["log_id"], batch_id)

    def result(self) -> DataFrame:
        events = self.events.read()
        return events.groupBy("event_date").agg(
            F.count("*").alias("events"),
            F.count_if(F.isnull("customer_id")).alias("anonymous_events"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
        )


class LateLogAudit(StreamJob):
    """Measures each event's lag and writes late events to ``late_events``.

    Lag is relative to the maximum event time among earlier arrivals and is independent of batch
    boundaries; see :mod:`tillwise.streaming.arrivals`.
    """

    needs_arrival_order = True

    def __init__(
        self,
        shop: Shop,
        out_dir: str | None = None,
        allowed_lag: int = ALLOWED_LAG_SECONDS,
    ) -> None:
        super().__init__(shop, out_dir)
        self.allowed_lag = allowed_lag
        self.arrivals = ArrivalTracker(self)
        self.late_events = self.table(
            "late_events", f"{EVENT_SCHEMA}, lag decimal(18,6)"
        )
        self.days = self.table(
            "days",
            """event_date date, on_time_events bigint, late_events bigint, late_purchases bigint,
            max_lag_seconds bigint""",
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        return with_event_date(logs)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self.arrivals.first_sightings(batch, batch_id)
        events_with_lag = new_events.withColumn(
            "lag", elapsed_seconds("event_time", "latest")
        ).drop("latest")
        with cached(self._tally(events_with_lag)) as stats:
            self.late_events.append(
                stats.dropna(subset=["late_event"]).select("late_event.*"), batch_id
            )
            by_date = (
                stats.drop("late_event")
                .unionByName(self.days.read(before=batch_id))
                .groupBy("event_date")
            )
            sums = [
                F.sum(name).alias(name)
                for name in ("on_time_events", "late_events", "late_purchases")
            ]
            self.days.write(
                by_date.agg(*sums, F.max("max_lag_seconds").alias("max_lag_seconds")),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.days.read()

    def _tally(self, events_with_lag: DataFrame) -> DataFrame:
        """Aggregate on-time events by date, keeping a separate row for each late event."""
        is_late = F.col("lag") > self.allowed_lag
        late_event = F.when(is_late, F.struct(*events_with_lag.columns))
        return events_with_lag.groupBy(
            "event_date", late_event.alias("late_event")
        ).agg(
            F.count_if(~is_late).alias("on_time_events"),
            F.count_if(is_late).alias("late_events"),
            F.count_if(is_late & (F.col("event_type") == "purchase")).alias(
                "late_purchases"
            ),
            F.floor(F.max("lag")).cast("long").alias("max_lag_seconds"),
        )
