"""Near-duplicate detection using SimHash fingerprints.

See Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002). Texts are scanned once;
later stages operate on distinct fingerprints, so a million copies of a text cost the same as one.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_texts, lengths_to_offsets, split_words
from tillwise.llm.documents import row_key, resample_rows
from tillwise.llm.hamming import find_spanning_edges
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup_join
from tillwise.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components of similar fingerprints.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Returns one row per
    input row: ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id), ``component`` (its
    minimum fingerprint) and ``row_key``.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Long texts are not
    truncated. Rows with null or duplicate ids are clustered by text as usual, and a component with only
    null ids has a null ``component_id``. Empty input returns an empty result.
    """
    fingerprints = materialize(fingerprint_texts(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    )
    edges = materialize(find_spanning_edges(distinct_fingerprints, max_distance))
    components = connected_components(edges.union(edges.select("neighbour", "node")))
    clustered = lookup_join(
        fingerprints,
        _assign_group_ids(distinct_fingerprints, components),
        "fingerprint",
    )
    return clustered.select(
        "doc_id", "fingerprint", "component_id", "component", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last and ties are broken by ``row_key``.
    """
    clustered = find_near_duplicates(docs, shingle_words, max_distance)
    row_counts = clustered.groupBy("component", "doc_id", "row_key").count()
    first_row = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "row_key", F.col("count").alias("rows"))
    )
    canonical = row_counts.groupBy("component").agg(first_row.alias("first"))
    return resample_rows(
        docs,
        row_key(),
        canonical.select("first.row_key", "first.rows", F.lit(1).alias("copies")),
    )


def fingerprint_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and 64-bit SimHash ``fingerprint`` (a signed long).

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words joined by spaces; a shorter text forms
    a single shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    return map_texts(
        keyed_docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def _assign_group_ids(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each fingerprint's ``component`` and set its ``component_id`` to the component's minimum id."""
    component_lookup = components.select(
        F.col("node").alias("fingerprint"), "component"
    )
    nodes = materialize(
        distinct_fingerprints.join(component_lookup, "fingerprint", "left")
    )
    connected = nodes.filter(F.isnotnull("component"))
    min_ids = materialize(
        connected.groupBy("component").agg(F.min("component_id").alias("component_id"))
    )
    singletons = nodes.filter(F.isnull("component")).withColumn(
        "component", F.col("fingerprint")
    )
    return singletons.unionByName(
        lookup_join(connected.drop("component_id"), min_ids, "component")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    shingles, text_indices = _build_shingles(pc.ascii_lower(texts), shingle_words)
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(encoded)
    )
    nonempty_indices, starts, shingle_counts = np.unique(
        text_indices, return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes.view(np.int64) >> bit & 1, starts)
        fingerprints[nonempty_indices] |= (2 * bit_counts > shingle_counts).astype(
            np.int64
        ) << bit
    return {"fingerprint": fingerprints}


def _build_shingles(texts: pa.Array, shingle_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return all shingles in order, along with the index of each shingle's source text."""
    words, text_indices = split_words(texts)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    positions = np.arange(len(words))
    ends = offsets[text_indices + 1]
    starts = np.flatnonzero(
        (positions + shingle_words <= ends) | (positions == offsets[text_indices])
    )
    word_indices = [
        pa.array(starts + step, mask=starts + step >= ends[starts])
        for step in range(shingle_words)
    ]
    return (
        pc.binary_join_element_wise(
            *map(words.take, word_indices), " ", null_handling="skip"
        ),
        text_indices[starts],
    )
