"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
Each stage consumes the full output of the previous one, and all but the last preserve their input columns,
regardless of column names. All stages accept null and empty texts, null ids, duplicate rows and empty
tables; see each stage's docstring for how they are handled.

    spark-submit corpus_pipeline.py /data/corpus /data/tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise import build_session
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from tillwise.llm.pieces import Tokenizer, encode_texts
from tillwise.llm.quality import drop_low_quality
from tillwise.llm.queries import SOURCE_WEIGHTS, read_table, with_token_digests
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Texts with no words are dropped."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ``ids`` with digests of the ids and the decoded text."""
    return with_token_digests(encode_texts(docs, Tokenizer(), with_decoded=True))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
