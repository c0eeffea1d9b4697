"""Compute a running maximum over a global ordering in parallel."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_range_bucket(
    df: DataFrame, key: str, num_buckets: int, name: str
) -> DataFrame:
    """Add a zero-based index that splits a numeric key into about ``num_buckets`` quantile buckets.

    Computing the quantiles scans ``df`` once.
    """
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    bounds = probabilities and df.approxQuantile(key, probabilities, 0.1 / num_buckets)
    if not bounds:
        return df.withColumn(name, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(bounds)), math.inf], inputCol=key, outputCol=name
    )
    return bucketizer.transform(df).withColumn(name, F.col(name).cast("int"))


def distinct_with_running_max(
    df: DataFrame, value_col: str, order_by: str, name: str
) -> DataFrame:
    """Deduplicate rows and add the running maximum of ``value_col``, ordered by the numeric ``order_by``.

    Rows are split at fixed quantiles into one bucket per shuffle partition. Each bucket's running maximum
    is computed independently, then combined with the maximum of all preceding buckets, which is broadcast
    as a table with one row per bucket. ``df`` is scanned several times.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = with_range_bucket(df, order_by, num_buckets, "_block")
    preceding_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_maxima = bucketed.groupBy("_block").agg(F.max(value_col).alias("_peak"))
    preceding_maxima = bucket_maxima.select(
        "_block", F.max("_peak").over(preceding_window).alias("_carried")
    )
    bucket_running_max = F.max(value_col).over(
        Window.partitionBy("_block").orderBy(order_by)
    )
    return (
        bucketed.distinct()
        .join(F.broadcast(preceding_maxima), "_block")
        .select(*df.columns, F.greatest("_carried", bucket_running_max).alias(name))
    )
