"""Tests for the BPE merge implementation, checked against the sentencepiece library."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, run_sql, table
from tillwise.llm.merges import MergeTable
from tillwise.llm.pieces import DEFAULT_MODEL, Tokenizer, decode_ids, encode_texts
from tillwise.llm.queries import sentencepiece_round_trip

TEXTS = (
    st.text() | st.text(" ▁\n\raeint.=-", max_size=300) | st.text("eint", min_size=60)
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def unchecked() -> Tokenizer:
    return Tokenizer(verify=False)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_encoding_matches_sentencepiece_for_arbitrary_text(library, unchecked, texts):
    encoded = unchecked.encode(texts, add_end=False)
    assert [ids.tolist() for ids in encoded] == list(map(library.encode, texts))


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=", "漢", "😀"])
def test_tied_merges_apply_leftmost_first_in_short_and_long_runs(
    library, unchecked, unit
):
    texts = [unit * length + "x" for length in (*range(70), 50_001)]
    assert [
        ids.tolist() for ids in unchecked.encode(texts, add_end=False)
    ] == library.encode(texts)


def test_report_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in run_sql(
        sample_dir, "documents", "SELECT doc_id, text FROM documents"
    ):
        ids = library.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library.decode(ids)),
            )
        )
    report_df = sentencepiece_round_trip(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    assert_same_rows(report_df, expected)


def test_encodes_and_decodes_edge_case_rows(spark, library, unchecked):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(random.Random(0), 200_000)),
        (3, "one"),
    ]
    encoded_df = encode_texts(documents(spark, rows), unchecked, add_start=True)
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        decode_ids(encoded_df, unchecked),
        [(i, library.decode(ids)) for i, ids in expected],
    )


def test_null_and_empty_id_arrays_decode_to_empty_string(spark, library, unchecked):
    rows = [(1, None), (2, []), (3, [None, *library.encode("kept")])]
    decoded_df = decode_ids(
        table(spark, rows, "doc_id long, ids array<int>"), unchecked
    )
    assert_same_rows(decoded_df, [(1, ""), (2, ""), (3, "kept")])


def test_empty_input_returns_no_rows(spark, unchecked):
    assert encode_texts(documents(spark, []), unchecked).isEmpty()


def test_encode_raises_on_mismatch_with_sentencepiece(monkeypatch):
    monkeypatch.setattr(
        MergeTable,
        "encode",
        lambda self, texts: [np.array([5], np.int32) for _ in texts],
    )
    with pytest.raises(ValueError, match="splits a text otherwise"):
        Tokenizer().encode(["any text"])
