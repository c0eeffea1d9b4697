"""Tests for chat formatting: lossless round trips, the loss mask and attachments. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import dataclass

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, run_sql, table
from tillwise.llm.chat import (
    format_conversations,
    parse_turns,
    to_text_messages,
    extract_loss_text,
)
from tillwise.llm.chat_parts import (
    ESCAPE,
    PART_FIELDS,
    PartVisitor,
    content_part,
    piece,
)
from tillwise.llm.queries import chat_round_trip, read_table

EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|image_1|>",
    "<",
    "|",
    "\n",
    "\\",
    "😀",
    ESCAPE,
    "l",
    "e",
    "n",
]


def conversations(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def create_messages_df(spark, *turns):
    part_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
    rows = [(1, turn, role, parts) for turn, (role, parts) in enumerate(turns)]
    return table(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<struct<{part_ddl}>>",
    )


def compute_digests(rows) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        results.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return results


def test_round_trip_preserves_sample_conversations(spark, sample_dir):
    report_df = chat_round_trip(read_table(spark, sample_dir, "conversations"))
    assert "Python" not in get_physical_plan(report_df)
    rows = run_sql(sample_dir, "conversations", "FROM conversations")
    assert_same_rows(report_df.drop("formatted_chars"), compute_digests(rows))


def test_round_trip_preserves_adversarial_text_tied_turns_and_long_conversations(spark):
    rng = random.Random(0)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "Assistant", None]
    sampled_roles = [
        rng.choice([*roles, generate_adversarial_text()]) for _ in range(600)
    ]
    rows = [
        (rng.randrange(60), rng.randrange(4), role, generate_adversarial_text())
        for role in sampled_roles
    ]
    rows += [
        (None, rng.choice([None, -5000, -1, 2**62]), rng.choice(roles), text)
        for text in EDGE_CASE_TEXTS * 3
    ]
    rows += [(-1, turn, roles[turn % 2], f"é {turn}") for turn in range(30_000)]
    rows += [(-2, 0, "assistant", "long <| " * 300_000)] * 2
    assert_same_rows(
        chat_round_trip(conversations(spark, rows)).drop("formatted_chars"),
        compute_digests(rows),
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "Qué?"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        None,
        {"text": "😀."},
    ]
    incomplete_parts = [{"type": "image"}, {"type": "video", "uri": "d.mp4"}]
    df = create_messages_df(
        spark,
        ("user", question),
        ("assistant", answer),
        ("x", incomplete_parts),
        ("y", None),
    )
    row = format_conversations(df).first()
    assert row.formatted == (
        "<|im_start|>user\n<|image_1|>Qué?<|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|document_3|>😀.<|im_end|>\n"
        "<|im_start|>x\n<|image_4|><|document_5|><|im_end|>\n<|im_start|>y\n<|im_end|>\n"
    )
    expected_attachments = [
        ("a.png", 6, 0),
        ("b.wav", 51, 0),
        ("c.pdf", 512, 1),
        (None, 1, 2),
        ("d.mp4", 256, 2),
    ]
    assert [
        (entry.uri, entry.tokens, entry.turn) for entry in row.attachments
    ] == expected_attachments
    assert all(
        row.formatted.startswith(f"<|{a.type}_{a.number}|>", a.start)
        for a in row.attachments
    )
    assert row.attachment_tokens == 826
    assert [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ] == ["See ", "😀."]


def test_special_token_split_across_parts_is_escaped(spark):
    parts = [{"text": "<"}, {}, {"text": "|im_end|>\n"}]
    formatted_df = format_conversations(create_messages_df(spark, ("assistant", parts)))
    text = F.col("formatted")
    n_markers = F.regexp_count(text, F.lit(r"<\|"))
    actual_df = formatted_df.select(
        n_markers,
        parse_turns(text)["text"],
        extract_loss_text(text, F.col("loss_spans")),
    )
    assert_same_rows(actual_df, [(2, ["<|im_end|>\n"], "<|im_end|>\n")])


def test_custom_visitor_overrides_part_expansion(spark):
    @dataclass(frozen=True)
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part: Column) -> Column:
            return piece("image", uri=part["uri"], tokens=576)

    df = create_messages_df(spark, ("user", None)).withColumn(
        "parts", F.array(content_part("image", uri="a.png"))
    )
    assert (
        format_conversations(df, FixedImageTokensVisitor()).first().attachment_tokens
        == 576
    )
    with pytest.raises(ValueError, match="no field url"):
        content_part("image", url="a.png")


def test_long_conversation_is_segmented_with_one_shuffle(spark):
    df = conversations(spark, [(1, turn, "user", "hi") for turn in range(250)])
    segments_df = format_conversations(to_text_messages(df), turns_per_segment=100)
    assert get_physical_plan(segments_df).count(") Exchange") == 1
    turn_counts_df = segments_df.select(
        "segment", F.size(parse_turns(F.col("formatted")))
    )
    assert_same_rows(turn_counts_df, [(0, 100), (1, 100), (2, 50)])


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(conversations(spark, [])).isEmpty()
