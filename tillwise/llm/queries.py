"""Report queries that run the operators on a directory of corpus tables, replacing large outputs with digests.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``) and ``pages`` (``page_id``, ``url``, ``html``), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import is_true
from tillwise.llm.chat import (
    format_conversations,
    parse_turns,
    to_text_messages,
    extract_loss_text,
)
from tillwise.llm.exact_dedup import find_exact_duplicates
from tillwise.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from tillwise.llm.language_model import score_texts
from tillwise.llm.mixing import plan_mix, assign_cyclic_weights
from tillwise.llm.pieces import Tokenizer, encode_texts
from tillwise.llm.quality import classify_quality
from tillwise.llm.simhash import find_near_duplicates
from tillwise.llm.toxicity import fit_toxicity_model, score_toxicity
from tillwise.llm.warc import read_records, write_archive
from tillwise.sources.workspace import new_scratch_path

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOXICITY_THRESHOLD = 0.7
SELF_LABELLED_PAGES = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop("row_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, whether it fails the base rules, and whether it is kept."""
    classified = classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the index, and summarise each record."""
    archive_dir = new_scratch_path(spark, "archive")
    index = write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_records(index, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), Tokenizer(), with_decoded=True
    )
    return with_token_digests(encoded).drop("ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add the token count and a digest of ``ids``, and replace the ``decoded`` text with its digest."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def extract_page_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Extract each page's main text, training on ``labelled`` and on pages labelled by their article markup."""
    examples = labelled.select("html", "main_text").union(
        label_by_markup(pages, SELF_LABELLED_PAGES)
    )
    extracted = extract_main_text(pages, fit_extractor(examples))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(0, folds=10)
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), parse them back and summarise each.

    A digest cannot be computed per segment, so this report, unlike the formatter, concatenates each
    conversation's segments. Repartitioning by ``conv_id`` up front avoids a second shuffle.
    """
    segments = format_conversations(
        to_text_messages(conversations.repartition("conv_id"))
    )
    formatted = F.col("formatted")
    loss_text = extract_loss_text(formatted, F.col("loss_spans")).alias("loss")
    sorted_segments = F.sort_array(
        F.collect_list(F.struct(F.isnull("segment"), "segment", formatted, loss_text))
    )
    concatenated = segments.groupBy("conv_id").agg(
        *[
            F.array_join(sorted_segments[name], "").alias(name)
            for name in ("formatted", "loss")
        ]
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return concatenated.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return is_true(F.crc32(F.col("doc_id").cast("string")) % folds == fold)
