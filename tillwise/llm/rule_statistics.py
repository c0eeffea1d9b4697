"""Compute the statistics used by the quality rules in a single pass over each full text."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm.batches import map_texts, split_words
from tillwise.llm.documents import WORD_PATTERN, row_key

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_repeat_words": "words inside any three-word window that occurs more than once",
    "n_top_word": "repeats of the most frequent word",
    "n_upper_words": "words of two or more letters, all in upper case",
    "n_letterless_words": "words without a letter",
    "n_marks": "characters in words that are neither letters nor digits",
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]"


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and ``STATISTICS`` counts, which are zero for a null text."""
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    return map_texts(
        keyed_docs, count_in_texts, ", ".join(f"{name} long" for name in STATISTICS)
    )


def count_in_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_idx = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()

    def sum_by_doc(word_values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_idx, word_values, len(texts)).astype(np.int64)

    def sum_vocab_values(vocab_values: pa.Array) -> np.ndarray:
        return sum_by_doc(vocab_values.to_numpy(zero_copy_only=False)[codes])

    # Assign one id to each distinct (document, word) pair.
    doc_word_ids = _factorize_pairs(doc_idx, codes)
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_repeats, doc_idx, np.bincount(doc_word_ids)[doc_word_ids] - 1
    )
    is_upper = pc.and_(
        pc.utf8_is_upper(vocabulary), pc.match_substring_regex(vocabulary, r"\pL\pL")
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": sum_by_doc(),
        "word_chars": sum_vocab_values(pc.utf8_length(vocabulary)),
        "n_symbols": sum_vocab_values(
            pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_by_doc(_in_repeated_window(doc_word_ids)),
        "n_top_word": top_word_repeats,
        "n_upper_words": sum_vocab_values(is_upper),
        "n_letterless_words": sum_vocab_values(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_marks": sum_vocab_values(
            pc.count_substring_regex(vocabulary, _NON_ALPHANUMERIC_PATTERN)
        ),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def _in_repeated_window(doc_word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Trigrams spanning documents are unique, so need no special handling."""
    trigram_ids = _factorize_pairs(
        _factorize_pairs(doc_word_ids[:-2], doc_word_ids[1:-1]), doc_word_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(doc_word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    doc_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_line_doc_idx = np.unique(doc_idx << 32 | codes) >> 32
    return np.bincount(doc_idx, minlength=len(texts)), np.bincount(
        distinct_line_doc_idx, minlength=len(texts)
    )
