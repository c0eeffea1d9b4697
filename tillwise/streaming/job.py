"""Common setup for streaming jobs: source declarations, checkpointing and the output directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.shop import Shop
from tillwise.sources.schemas import WEB_LOGS, Source
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import cached, new_scratch_path

MAX_BATCH_BYTES = 64 * 1024**3

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, folder: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the source's declared schema.

    Each micro-batch is limited to ``files_per_batch`` files if set, otherwise to ``MAX_BATCH_BYTES``.
    """
    reader = spark.readStream.schema(source.schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.parquet(folder).select(source.columns)


class StreamJob(ABC):
    """Base class for streaming queries whose micro-batches update tables under ``out_dir``.

    On restart, Spark replays the uncommitted batch with the same batch ID. For exactly-once semantics,
    ``store`` reads only table versions before that ID and writes only the version with that ID.
    """

    sources: tuple[Source, ...] = (WEB_LOGS,)
    output_mode = "append"
    uses_state_store = False
    needs_arrival_order = False

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        self.shop = shop
        self.out_dir = out_dir or new_scratch_path(shop.spark, "stream")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one input stream per entry in ``sources``."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result of all batches processed so far from the output tables."""

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.out_dir}/checkpoint").start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> StoredTable:
        return StoredTable(
            self.shop.spark, f"{self.out_dir}/{name}", schema, partition_by
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self.uses_state_store:
            self.store(batch, batch_id)
            return
        # Force evaluation so that Spark updates the state store, even if a replayed write skips the batch.
        with cached(batch):
            batch.count()
            self.store(batch, batch_id)
