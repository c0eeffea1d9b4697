"""Main text extraction from web pages using a conditional random field (CRF) over their leaf blocks.

The CRF combines each block's ancestor and text features with the labels of adjacent blocks, so it can keep a
short line within an article and drop a long user comment. It is trained on pages labelled with their main text.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.batches import map_texts
from tillwise.llm.crf import LinearChainCRF, LabelledSequences, fit_crf
from tillwise.llm.documents import hash_sample, text_or_empty
from tillwise.llm.html_blocks import parse_page
from tillwise.llm.html_features import STEPS, describe, find_marked_main_blocks
from tillwise.operators.skew import repartition_for_explode

MAX_PAGES = 2_000
MAX_BLOCKS = 200

_SEQUENCE_SCHEMA = pa.schema(
    {
        "sort_key": pa.string(),
        "features": pa.list_(pa.list_(pa.string())),
        "steps": pa.list_(pa.int8()),
        "labels": pa.list_(pa.bool_()),
    }
)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text consists of the selected blocks in document order, with single spaces within and between them.
    It is empty if the HTML is null or empty or if no block is selected. Pages are parsed in full regardless
    of length or depth, and malformed markup is repaired. IDs and URLs are passed through, including nulls
    and duplicates. Empty input returns an empty result.
    """

    def extract_batch(pages_html: pa.Array) -> dict[str, list[str]]:
        return {"text": [main_text(html, model) for html in pages_html.to_pylist()]}

    return map_texts(
        pages.select("page_id", "url", F.col("html").alias("text")),
        extract_batch,
        "text string",
    )


def main_text(html: str, model: LinearChainCRF) -> str:
    page = parse_page(html)
    labels = model.decode(*describe(page))
    return " ".join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_PAGES, max_blocks: int = MAX_BLOCKS
) -> LinearChainCRF:
    """Train the CRF on at most ``max_pages`` rows of ``labelled_pages`` (``html``, ``main_text``).

    A page is skipped if either column is null, it has more than ``max_blocks`` blocks, or its main text does
    not align with whole blocks. Each remaining page is also used with its landmark tags and class names
    masked, so the model generalises to pages without them. With no training pages, it selects no blocks.
    """

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [
                seq
                for row in batch.to_pylist()
                for seq in _build_training_sequences(row, max_blocks)
            ]
            yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_SCHEMA)

    sample = hash_sample(
        labelled_pages.select("html", "main_text").dropna(),
        max_pages,
        "html",
        "main_text",
    )
    keyed = repartition_for_explode(
        sample.withColumn("digest", F.md5(F.concat("html", "main_text"))), "digest"
    )
    sequences = (
        keyed.mapInArrow(build_sequences, from_arrow_schema(_SEQUENCE_SCHEMA))
        .toArrow()
        .sort_by("sort_key")
    )
    return fit_crf(LabelledSequences(sequences, len(STEPS)))


def label_by_markup(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Generate weak labels for :func:`fit_extractor` from pages whose markup identifies the main content.

    Samples at most ``max_pages`` rows of ``pages`` (``page_id``, ``html``).
    """

    def label_batch(pages_html: pa.Array) -> dict[str, list]:
        main_blocks = (
            find_marked_main_blocks(parse_page(html)) for html in pages_html.to_pylist()
        )
        return {
            "html": pages_html,
            "main_text": [
                " ".join(block.text for block in blocks) for blocks in main_blocks
            ],
        }

    texts = pages.select("page_id", text_or_empty("html").alias("text"))
    sample = repartition_for_explode(
        hash_sample(texts, max_pages, "page_id", "text"), "page_id"
    ).select("text")
    return map_texts(sample, label_batch, "html string, main_text string").where(
        F.col("main_text") != ""
    )


def align_blocks(texts: list[str], target_text: str) -> list[bool] | None:
    """Flag the blocks that form ``target_text``, preferring later duplicates. Return ``None`` if alignment fails."""
    normalised = "".join(f"{word} " for word in target_text.split())
    selected_by_offset: dict[int, frozenset[int]] = {0: frozenset()}
    for index, text in enumerate(texts):
        for offset, selected in list(selected_by_offset.items()):
            if normalised.startswith(f"{text} ", offset):
                selected_by_offset[offset + len(text) + 1] = selected | {index}
    selected = selected_by_offset.get(len(normalised))
    return (
        None if selected is None else [index in selected for index in range(len(texts))]
    )


def _build_training_sequences(row: dict, max_blocks: int) -> Iterator[dict]:
    page = parse_page(row["html"])
    texts = [block.text for block in page.blocks]
    if len(texts) <= max_blocks and (labels := align_blocks(texts, row["main_text"])):
        for use_marks in (True, False):
            sequence = describe(page, use_marks)._asdict()
            yield {
                "sort_key": f"{row['digest']} {use_marks}",
                **sequence,
                "labels": labels,
            }
