"""Backfill a streaming job from the shop's tables, then process new files as they arrive."""

import math
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.checks import check
from tillwise.operators.running import with_range_bucket
from tillwise.sources import files
from tillwise.sources.schemas import Source
from tillwise.sources.stored import StoredTable
from tillwise.sources.tables import is_csv
from tillwise.streaming.inputs import InputFiles
from tillwise.streaming.job import MAX_BATCH_BYTES, StreamJob, read_stream

DEFAULT_BATCHES = 3


def backfill(job: StreamJob, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Run the job on all unprocessed files in its source tables and return the result.

    Uses roughly ``batches`` micro-batches, or more if one would exceed ``MAX_BATCH_BYTES``. Parquet
    directories are streamed in place. New files from other sources are staged in key-range chunks and
    replayed, as are directories that were not written in arrival order when the job requires it.
    An interrupted backfill resumes where it stopped. The job fails if a processed file was modified
    or deleted, because its result could no longer match the source table.
    """
    if _was_replayed(job) or not _can_stream_in_place(job):
        _replay_in_key_order(job, batches)
    else:
        job.catch_up(
            *[_stream_new_files(job, source, batches) for source in job.sources]
        )
    return job.result()


def follow(job: StreamJob, trigger_interval: str) -> StreamingQuery:
    """Start a long-running query on the source directories with a ``trigger_interval`` such as "5 minutes"."""
    check(
        _has_parquet_dir_sources(job), "only folders of Parquet files can be followed"
    )
    check(
        not _was_replayed(job),
        f"{job.out_dir} was filled from a copy; the files would count twice",
    )
    streams = [
        read_stream(job.shop.spark, job.shop.location(source), source)
        for source in job.sources
    ]
    return job.start(*streams, processingTime=trigger_interval)


def _has_parquet_dir_sources(job: StreamJob) -> bool:
    locations = [job.shop.location(source) for source in job.sources]
    return all(
        isinstance(path, str)
        and not is_csv(path)
        and files.is_directory(job.shop.spark, path)
        for path in locations
    )


def _can_stream_in_place(job: StreamJob) -> bool:
    if not _has_parquet_dir_sources(job):
        return False
    has_checkpoint = files.exists(job.shop.spark, f"{job.out_dir}/checkpoint")
    return (
        has_checkpoint
        or not job.needs_arrival_order
        or all(_files_in_key_order(job, s) for s in job.sources)
    )


def _files_in_key_order(job: StreamJob, source: Source) -> bool:
    """Return whether key ranges increase with file modification time, the order in which a stream reads files."""
    rows = job.shop.spark.read.schema(source.schema).parquet(job.shop.location(source))
    by_file = rows.groupBy("_metadata.file_modification_time", "_metadata.file_path")
    key_ranges = sorted(
        by_file.agg(
            F.min(source.key).alias("low"), F.max(source.key).alias("high")
        ).collect()
    )
    return all(
        earlier[0] < later[0] and earlier.high <= later.low
        for earlier, later in pairwise(key_ranges)
    )


def _get_ingestion_state(job: StreamJob, source: Source) -> StoredTable:
    """Return the state table that tracks ingested ``files`` and stores replay chunks (``pieces``)."""
    return StoredTable(
        job.shop.spark, f"{job.out_dir}/inputs/{source.name}", split_by="piece"
    )


def _was_replayed(job: StreamJob) -> bool:
    return any(
        "pieces" in _get_ingestion_state(job, source).version().notes
        for source in job.sources
    )


def _find_new_files(
    job: StreamJob, source: Source, batches: int
) -> tuple[InputFiles, list[str], int]:
    """Return the source's input files, the new files among them, and the number of batches those require."""
    inputs = InputFiles.of(job.shop, source)
    new_files = inputs.new_since(_get_ingestion_state(job, source))
    return (
        inputs,
        new_files,
        max(batches, math.ceil(inputs.bytes_in(new_files) / MAX_BATCH_BYTES)),
    )


def _stream_new_files(job: StreamJob, source: Source, batches: int) -> DataFrame:
    inputs, new_files, batches = _find_new_files(job, source, batches)
    if new_files:
        _get_ingestion_state(job, source).note(files=inputs.listing)
    return read_stream(
        job.shop.spark,
        job.shop.location(source),
        source,
        math.ceil(len(new_files) / batches),
    )


def _replay_in_key_order(job: StreamJob, batches: int) -> None:
    """Move staged chunks into the job's input directories one at a time, waiting for each to be processed."""
    spark = job.shop.spark
    input_dirs = {
        source: f"{job.out_dir}/inbox/{source.name}" for source in job.sources
    }
    moves = [
        [
            (folder, f"{input_dir}/{chunk_id}")
            for chunk_id, folder in _prepare_pending_chunks(job, source, batches)
        ]
        for source, input_dir in input_dirs.items()
    ]
    query = job.start(
        *[
            read_stream(spark, f"{input_dir}/*", source)
            for source, input_dir in input_dirs.items()
        ]
    )
    try:
        query.processAllAvailable()
        for next_moves in zip_longest(*moves):
            for folder, target in filter(None, next_moves):
                files.publish(spark, folder, target)
            query.processAllAvailable()
    finally:
        query.stop()


def _prepare_pending_chunks(
    job: StreamJob, source: Source, batches: int
) -> list[tuple[int, str]]:
    """Stage new files as additional key-range chunks and return the ID and directory of each pending chunk."""
    table = _get_ingestion_state(job, source)
    inputs, new_files, batches = _find_new_files(job, source, batches)
    if new_files:
        first_id = table.version().notes.get("pieces", 0)
        bucketed = with_range_bucket(
            inputs.read(new_files), source.key, batches, "piece"
        )
        chunks = bucketed.withColumn("piece", F.col("piece") + first_id)
        table.write(
            chunks,
            parts=range(first_id, first_id + batches),
            files=inputs.listing,
            pieces=first_id + batches,
        )
    partitions = table.version().parts
    folders = sorted(
        (int(chunk), f"{table.path}/{folder}")
        for chunk in partitions
        for folder in partitions[chunk]
    )
    return [
        (chunk_id, folder)
        for chunk_id, folder in folders
        if files.exists(job.shop.spark, folder)
    ]
