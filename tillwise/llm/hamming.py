"""Hamming distance search over 64-bit fingerprints using pivot distance tables.

Each fingerprint is represented by its Hamming distances to a set of reference fingerprints, the pivots. By the
triangle inequality, two fingerprints within distance k differ by at most k in their distance to every pivot. A
pair is pruned if its largest difference exceeds k, and only the remaining candidates are compared bitwise.
See Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating search
algorithm" (Pattern Recognition Letters, 1994).

A single table for the whole corpus would be too large to search, so the fingerprints are first partitioned
into small tables. If the bits that vary within a table are split into k + 1 parts, any two members within
distance k match exactly on at least one part. An oversized table can therefore be replaced by one table per
part and value without losing any pair. This is repeated until every table is within the size limit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slice_batch
from tillwise.operators.joins import anti_join, lookup_join
from tillwise.sources.workspace import materialize

FINGERPRINT_BITS = 64
NUM_PIVOTS = 32
MAX_TABLE_ROWS = 2048

_ROWS_PER_SEARCH = 100_000


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = NUM_PIVOTS,
    table_rows: int = MAX_TABLE_ROWS,
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) that span each connected component of similar fingerprints.

    Two fingerprints are adjacent if they differ in at most ``max_distance`` bits. ``fingerprints`` must have
    distinct values in its ``fingerprint`` column and be cheap to rescan. Matches within a table are reduced
    to one edge per member, so a dense cluster does not emit all its pairs. Neither ``num_pivots`` nor
    ``table_rows``, the size above which a table is split, affects the resulting components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or table_rows < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and table_rows at least 2 ** max_distance"
        )
    pivots = np.random.default_rng(0).integers(
        2**FINGERPRINT_BITS, size=num_pivots, dtype=np.uint64
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(
                batch, pc.list_value_length(batch["members"]), _ROWS_PER_SEARCH
            ):
                yield _search_tables(batch_slice["members"], pivots, max_distance)

    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    tables = (
        _partition_into_tables(fingerprints, max_distance + 1, table_rows)
        .groupBy("table")
        .agg(members)
    )
    candidate_tables = tables.filter(F.size("members") > 1).select("members")
    return candidate_tables.mapInArrow(search_batches, "node long, neighbour long")


def find_close_pairs(
    fingerprints: np.ndarray,
    table_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of all fingerprints in the same table and within ``max_distance`` of each other."""
    pivot_dists = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((pivot_dists[:, 0], table_ids))
    fingerprints = fingerprints[order]
    table_ids = table_ids[order]
    pivot_dists = pivot_dists[order]
    left_indices, right_indices = [], []
    rows = np.arange(len(order))
    # Compare each row with later rows until the table changes or the first pivot distance is out of range.
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        in_range = pivot_dists[rows + offset, 0] - pivot_dists[rows, 0] <= max_distance
        rows = rows[in_range & (table_ids[rows + offset] == table_ids[rows])]
        candidates = rows[
            np.abs(pivot_dists[rows] - pivot_dists[rows + offset]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        left_indices.append(order[matches])
        right_indices.append(order[matches + offset])
        if not len(rows):
            return np.concatenate(left_indices), np.concatenate(right_indices)


def _partition_into_tables(
    fingerprints: DataFrame, parts: int, table_rows: int
) -> DataFrame:
    """Return (``fingerprint``, ``table``) assignments with at most ``table_rows`` rows per table."""
    single_bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    initial_masks = F.lit(
        np.array([single_bits[part::parts].sum() for part in range(parts)])
    )
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("table"), initial_masks.alias("masks")
    )
    completed = []
    while True:
        masked = pending.select(
            "fingerprint", "table", F.explode("masks").alias("mask")
        )
        table_id = F.xxhash64(
            "table", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        assignments = materialize(masked.select("fingerprint", table_id.alias("table")))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        table_stats = assignments.groupBy("table").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized = table_stats.filter(F.col("rows") > table_rows)
        to_split = materialize(
            oversized.select(
                "table", _build_bit_masks(F.col("varying"), parts).alias("masks")
            )
        )
        if to_split.isEmpty():
            return reduce(DataFrame.unionByName, completed, assignments)
        completed.append(anti_join(assignments, to_split, "table"))
        pending = lookup_join(assignments, to_split, "table", "inner")


def _build_bit_masks(bits: Column, parts: int) -> Column:
    """Distribute the set bits round-robin across ``parts`` masks."""
    single_bits = F.array(
        *[
            F.shiftleft(F.lit(1).cast("long"), shift)
            for shift in range(FINGERPRINT_BITS)
        ]
    )
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(part: int) -> Column:
        part_bits = F.filter(set_bits, lambda _, index: index % parts == part)
        return F.aggregate(
            part_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(parts)))


def _search_tables(
    members: pa.ListArray, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Find connected components within each table and return an edge from each non-root member to its root."""
    fingerprints = members.flatten().to_numpy()
    table_ids = pc.list_parent_indices(members).to_numpy()
    left_indices, right_indices = find_close_pairs(
        fingerprints.view(np.uint64), table_ids, pivots, max_distance
    )
    roots = np.arange(len(fingerprints))
    while (roots[left_indices] != roots[right_indices]).any():
        endpoint_roots = roots[left_indices], roots[right_indices]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {
            "node": fingerprints[is_non_root],
            "neighbour": fingerprints[roots[is_non_root]],
        }
    )
