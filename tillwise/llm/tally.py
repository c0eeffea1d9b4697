"""Sharded counting that gives each block of a corpus the global counts of its keys.

Equivalent to a ``groupBy`` and a join back, but with one row per block and shard (key range) instead of one
per key. A block sends a *request* with its sorted distinct keys and local counts. The shard sums the counts
and returns a *response* with the totals in the same order, so keys are shuffled in one direction only, as
compressed deltas. Skew is bounded: even a hot key making up a third of the corpus is sent once per block.

If every block sent requests to every shard, rows would get smaller as the corpus grows. Above ``fan`` blocks,
tree aggregation is used instead: each relay merges the requests of ``fan`` blocks and forwards the result.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

MAX_FAN_OUT = 4096

REQUEST_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "shard": pa.int64(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
    }
)
RESPONSE_SCHEMA = pa.schema(
    {"sender": pa.int64(), "shard": pa.int64(), "totals": pa.binary()}
)


@dataclass(frozen=True)
class ShardedCounter:
    """Counts keys from about ``senders`` full blocks, range-partitioned into ``shards`` shards.

    Keys are assumed to be uniformly distributed below ``key_limit``.
    """

    key_limit: int
    senders: int
    shards: int
    fan: int = MAX_FAN_OUT

    def ask(
        self,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray,
        shards: range | None = None,
    ) -> pa.Table:
        """Build per-shard requests for sorted distinct keys, which must fall within ``shards`` if given."""
        shards = shards or range(self.shards)
        boundaries = np.array(
            [shard * self.key_limit // self.shards for shard in shards[1:]], np.uint64
        )
        split_points = np.searchsorted(keys, boundaries)
        rows = [
            {
                "sender": sender,
                "shard": shard,
                "gaps": delta_encode(chunk),
                "counts": compress_int64(chunk_counts),
            }
            for shard, chunk, chunk_counts in zip(
                shards, np.split(keys, split_points), np.split(counts, split_points)
            )
            if len(chunk)
        ]
        return pa.Table.from_pylist(rows, REQUEST_SCHEMA)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Compute global counts, returning one ``RESPONSE_SCHEMA`` row per ``REQUEST_SCHEMA`` row."""
        num_relays = math.ceil(self.senders / self.fan)
        groups = requests.withColumn(
            "relay", F.pmod("sender", F.lit(num_relays))
        ).groupBy("shard", "relay")
        if num_relays == 1:
            return groups.applyInArrow(
                lambda group: _build_responses(group),
                from_arrow_schema(RESPONSE_SCHEMA),
            )

        split_factor = min(num_relays, self.fan)
        next_level = replace(
            self, senders=num_relays, shards=self.shards * split_factor
        )

        def forward_requests(
            group_key: tuple[pa.Scalar, ...], group: pa.Table
        ) -> pa.Table:
            shard, relay = (scalar.as_py() for scalar in group_key)
            keys, counts, _ = _merge_requests(group)
            return next_level.ask(
                relay,
                keys,
                counts,
                range(shard * split_factor, (shard + 1) * split_factor),
            )

        responses = next_level.answer(
            groups.applyInArrow(forward_requests, from_arrow_schema(REQUEST_SCHEMA))
        )
        by_relay = responses.withColumn(
            "parent", F.floor(F.col("shard") / split_factor)
        ).groupBy("parent", "sender")
        return groups.cogroup(by_relay).applyInArrow(
            lambda group, upstream: _build_responses(group, unpack_totals(upstream)),
            from_arrow_schema(RESPONSE_SCHEMA),
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals from all responses to one sender, in the order of its requested keys."""
    return np.concatenate(
        [
            decompress_int64(totals)
            for totals in responses.sort_by("shard")["totals"].to_pylist()
        ]
    )


def compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so that small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def decompress_int64(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(compressed), np.uint8
    )
    return np.stack(list(planes.reshape(8, -1)), axis=1).view("<i8").ravel()


def delta_encode(keys: np.ndarray) -> bytes:
    """Delta-encode and compress unsigned keys. The deltas are small when the keys are sorted."""
    return compress_int64(np.diff(keys, prepend=np.uint64(0)))


def delta_decode(encoded: bytes) -> np.ndarray:
    return np.cumsum(decompress_int64(encoded).view(np.uint64))


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the distinct keys."""
    request_keys = [delta_decode(deltas) for deltas in requests["gaps"].to_pylist()]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.concatenate(
        [decompress_int64(counts) for counts in requests["counts"].to_pylist()]
    )
    end_offsets = np.cumsum([len(chunk) for chunk in request_keys])
    return (
        keys,
        np.bincount(key_indices, counts).astype(np.int64),
        np.split(key_indices, end_offsets[:-1]),
    )


def _build_responses(requests: pa.Table, totals: np.ndarray | None = None) -> pa.Table:
    """Build one response per request from the merged keys' ``totals``, defaulting to the sums over ``requests``."""
    _, local_totals, request_indices = _merge_requests(requests)
    totals = local_totals if totals is None else totals
    compressed = [compress_int64(totals[indices]) for indices in request_indices]
    return pa.table(
        [requests["sender"], requests["shard"], compressed], schema=RESPONSE_SCHEMA
    )
