"""Track the web log's high-water mark: the maximum event time seen as of each event's arrival.

Spark's watermark advances only between batches, so which events are late depends on batch boundaries. This
high-water mark is updated per event in order of ``log_id``, which increases in order of first arrival.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.clock import shop_time
from tillwise.operators.running import distinct_with_running_max
from tillwise.sources.schemas import WEB_LOGS
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sinks import DatePartitionedTable

EVENT_SCHEMA = f"{WEB_LOGS.ddl}, event_date date"


class ArrivalTracker:
    """Track all event IDs seen so far, along with the maximum ID and maximum event time."""

    def __init__(self, job: StreamJob) -> None:
        self.log_ids = DatePartitionedTable(
            job.table("log_ids", "log_id bigint, event_date date"), "event_date"
        )
        self.peaks = job.table("clock", "log_id bigint, event_time timestamp_ntz")

    def time_after(self, batch_id: int) -> datetime | None:
        """Return the maximum event time seen up to and including the given batch."""
        return self._peaks(before=batch_id + 1)[1]

    def first_sightings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate events within and across batches, adding the running maximum event time as ``latest``.

        IDs at or below the maximum from earlier batches are checked against the stored IDs. Unseen ones are
        out of order and are treated as arriving at the start of this batch.
        """
        max_log_id, max_time = self._peaks(before=batch_id)
        events = batch
        if max_log_id is not None:
            is_in_order = F.col("log_id") > max_log_id
            out_of_order_events = self.log_ids.unseen(
                batch.filter(~is_in_order), ["log_id"], batch_id
            )
            events = batch.filter(is_in_order).union(out_of_order_events)
        self.log_ids.append(events.select("log_id", "event_date"), batch_id)
        candidates = batch.select("log_id", "event_time").union(
            self.peaks.read(before=batch_id)
        )
        self.peaks.write(
            candidates.agg(*[F.max(name).alias(name) for name in candidates.columns]),
            batch_id,
        )

        deduped = distinct_with_running_max(
            events, "event_time", order_by="log_id", name="latest"
        )
        return (
            deduped.withColumn("latest", F.greatest("latest", shop_time(max_time)))
            if max_time
            else deduped
        )

    def _peaks(self, before: int) -> tuple[int | None, datetime | None]:
        return self.peaks.read(before).first() or (None, None)
