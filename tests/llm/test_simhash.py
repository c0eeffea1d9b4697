"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    run_sql,
    extract_words,
)
from tillwise.llm import hamming
from tillwise.llm.queries import simhash_groups
from tillwise.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint_texts,
)


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = extract_words(ascii_lower(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_min_reachable_nodes(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints(rng: random.Random, size: int) -> list[int]:
    """Generate a cluster of fingerprints within a few bits of one centre, plus random chains and outliers."""
    centre = rng.getrandbits(64)
    bits = rng.sample(range(64), 16)
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
        for _ in range(size)
    }
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            values.add(value)
    return sorted(values)


def test_simhash_groups_match_all_pairs_comparison(spark, sample_dir, tmp_path):
    rng, rows = random.Random(4), run_sql(
        sample_dir, "documents", "SELECT doc_id, text FROM documents"
    )
    cumulative_texts = accumulate(
        [generate_text(rng, 1000), *[generate_text(rng, 4) for _ in range(60)]]
    )
    rows += zip(rng.sample(range(-100, 0), 61), cumulative_texts)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    group_ids = find_min_reachable_nodes(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, length):
    texts = [*EDGE_CASE_TEXTS, "a tie of two", generate_text(random.Random(0), 70_000)]
    actual = (
        fingerprint_texts(documents(spark, enumerate(texts)), length)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        fingerprint(text, length) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [0, 2, 4])
@pytest.mark.parametrize("pivots", [1, 32])
def test_pivot_pruning_preserves_all_close_pairs(max_distance, pivots):
    values = generate_clustered_fingerprints(random.Random(1), 300) * 2
    table_ids = np.arange(len(values)) % 3
    pivot_values = np.random.default_rng(0).integers(
        2**64, size=pivots, dtype=np.uint64
    )
    actual = hamming.find_close_pairs(
        np.array(values, np.uint64), table_ids, pivot_values, max_distance
    )
    pairs = combinations(range(len(values)), 2)
    close_pairs = [
        (a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= max_distance
    ]
    assert sorted(map(sorted, zip(*actual))) == [
        [a, b] for a, b in close_pairs if table_ids[a] == table_ids[b]
    ]


def test_splitting_oversized_tables_preserves_connectivity(spark):
    values = (
        np.array(generate_clustered_fingerprints(random.Random(2), 400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(values, "long").toDF("fingerprint")
    close_pairs = [
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    edges = hamming.find_spanning_edges(
        fingerprints_df, max_distance=2, table_rows=16
    ).collect()
    assert find_min_reachable_nodes(values, edges) == find_min_reachable_nodes(
        values, close_pairs
    )
    table_sizes_df = (
        hamming._partition_into_tables(fingerprints_df, parts=3, table_rows=16)
        .groupBy("table")
        .count()
    )
    assert table_sizes_df.agg(F.max("count")).first()[0] <= 16


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_handles_skewed_groups_null_ids_and_duplicate_rows(spark):
    text = generate_text(random.Random(3), 6000)
    rows = [(None, text), (8, text + "more"), (8, text + "more"), (8, "other")]
    rows += [(None, "no id"), (None, "NO id")]
    docs_df = documents(
        spark,
        [*rows, *[(doc_id, None if doc_id % 2 else " ") for doc_id in range(20, 60)]],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(8, text + "more"), (None, "no id"), (8, "other"), (20, " ")]
    assert_same_rows(deduplicated_df.select("doc_id", F.lower("text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
