"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.test_recovery import simulate_executor_loss
from tillwise.llm.pieces import Tokenizer, decode_ids
from tillwise.sources.workspace import materialize


def write_corpus(spark, folder, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_the_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 100), ["a", "b", None][doc_id % 3])
        for doc_id in range(1, 241)
    ]
    clean_rows += [
        (None, generate_text(rng, 100), "a"),
        (0, generate_text(rng, 5000), "a"),
    ]
    low_quality_rows = [
        (300 + i, " | ".join(generate_text(rng, 100).split()), "a") for i in range(20)
    ]
    low_quality_rows += [(400 + i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    exact_duplicates = [clean_rows[0], (500, clean_rows[1][1].replace(" ", "  "), "a")]
    near_duplicates = [(600, clean_rows[-1][1] + "more", "b")]
    labels = [(doc_id, int(doc_id < 300)) for doc_id in [*range(100), *range(300, 310)]]
    folder = write_corpus(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + exact_duplicates + near_duplicates,
        labels,
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_df = stage(spark, results[-1], folder)
        simulate_executor_loss(spark)
        results.append(materialize(stage_df))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row[:3] for row in df.collect()) for df in results[1:-1]
    )
    assert filtered == Counter(clean_rows + exact_duplicates + near_duplicates)
    assert exact_deduped == Counter(clean_rows + near_duplicates)
    assert near_deduped == Counter(clean_rows)

    word_counts = Counter()
    for (_, text, source), copies in mixed.items():
        word_counts[source] += copies * len(text.split())
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) <= 3
    shares = {source: n_words / 29_100 for source, n_words in word_counts.items()}
    assert shares == pytest.approx({"a": 5 / 8, "b": 2 / 8, None: 1 / 8}, abs=0.01)
    decoded = Counter(map(tuple, decode_ids(results[-1], Tokenizer()).collect()))
    assert decoded == {
        (doc_id, text): copies for (doc_id, text, _), copies in mixed.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert tokens_df.isEmpty()
