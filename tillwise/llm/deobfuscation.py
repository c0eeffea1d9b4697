"""Text deobfuscation with a noisy channel model: "h3ll0", "h e l l o" and "heeello" become "hello".

The original text is assumed to have passed through a channel that replaces letters with look-alikes, inserts
separators and repeats letters. Each observed character therefore has several candidate decodings, which
together form a lattice. Viterbi decoding finds the path that minimises the channel cost plus the cost under
a character language model. Costs are negative natural log probabilities.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_texts, lengths_to_offsets, split_words
from tillwise.llm.documents import text_or_empty

# Candidate letters for each look-alike character: digits, symbols, then Cyrillic homoglyphs.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}
LOOKALIKE_COST = 2.0
# Keeping a look-alike unchanged also has a cost, since it is somewhat unlikely next to letters.
LITERAL_COST = 1.0
SEPARATOR_COST = 2.0
# Double letters are common and triples are rare, so collapsing a double costs more.
DOUBLING_COST = 5.0
ELONGATION_COST = 0.5

NGRAM_ORDER = 5
MAX_NGRAMS = 200_000
LETTER = r"[\p{L}\p{M}]"
# Larger slices have a higher share of duplicate words, which are decoded only once.
SLICE_BYTES = 6 * 1024 * 1024

_WORD_BOUNDARY = " "
# Joins spaced-out letters into one token. It never occurs in normalised text.
_CHAR_JOINER = "\N{NO-BREAK SPACE}"
_PUNCTUATION = ".,;:!?"
# Longer letter sequences are not useful training data for the character model.
_MAX_WORD_LENGTH = 64

_SPACED_CHARS_PATTERN = re.compile(r" \S(?: {1,3}\S(?=[.,!?]*+(?!\S))){2,}+[.,!?]*")
_AMBIGUOUS_CHAR_PATTERN = re.compile(
    rf"[\W\d_{re.escape(''.join(LOOKALIKES))}]|(?<=(.))\1"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(\D)\1{3,}+")
# Matches non-letters inside a word, look-alikes at either end, or mixed scripts.
_SUSPICIOUS_CHAR_PATTERN = (
    r"\pL(?:\PL+\pL|[\p{Nd}$+@€])|[\p{Nd}!$(+@|€]\pL|[a-z][а-і]|[а-і][a-z]"
)


class CharacterModel:
    """A character n-gram language model of order ``NGRAM_ORDER`` with Witten-Bell smoothing.

    Words are padded with a space on each side. The probability mass of pruned n-grams goes to the next
    lower order.
    """

    def __init__(self, counts: Mapping[str, int]) -> None:
        distinct_continuations = Counter()
        continuation_totals = Counter()
        for ngram, count in counts.items():
            distinct_continuations[ngram[:-1]] += 1
            continuation_totals[ngram[:-1]] += count
        denominators = {
            context: counts.get(context, continuation_totals[""]) + n
            for context, n in distinct_continuations.items()
        }
        backoff_weights = {
            context: 1 - continuation_totals[context] / denominator
            for context, denominator in denominators.items()
        }
        probabilities = {"": 1 / (distinct_continuations[""] + 1)}
        for ngram in sorted(counts, key=len):
            context, lower_order_prob = ngram[:-1], probabilities[ngram[1:]]
            probabilities[ngram] = (
                counts[ngram] / denominators[context]
                + backoff_weights[context] * lower_order_prob
            )
        self._costs = {
            ngram: -math.log(probability)
            for ngram, probability in probabilities.items()
        }
        self._backoff_costs = {
            context: -math.log(weight) for context, weight in backoff_weights.items()
        }

    def cost(self, ngram: str) -> float:
        """Return the cost of the last character given the preceding context."""
        backoff_cost = 0.0
        while ngram not in self._costs:
            backoff_cost += self._backoff_costs.get(ngram[:-1], 0.0)
            ngram = ngram[1:]
        return backoff_cost + self._costs[ngram]

    def step(self, state: str, character: str) -> tuple[float, str]:
        """Return the cost of appending a character and the next state. Any non-letter ends the word.

        A state is the longest suffix of the current word that is a known context. Earlier characters cannot
        affect later costs, so only the lowest-cost path to each state matters.
        """
        if not character.isalpha():
            return (
                0.0 if state == _WORD_BOUNDARY else self.cost(state + _WORD_BOUNDARY)
            ), _WORD_BOUNDARY
        ngram = next_state = state + character
        while next_state and next_state not in self._backoff_costs:
            next_state = next_state[1:]
        return self.cost(ngram), next_state

    def is_familiar(self, word: str) -> bool:
        """Return whether the model contains every n-gram of length ``NGRAM_ORDER`` in the padded word."""
        padded = f"{_WORD_BOUNDARY}{word}{_WORD_BOUNDARY}"
        starts = range(max(len(padded) - NGRAM_ORDER, 0) + 1)
        return all(
            padded[start : start + NGRAM_ORDER] in self._costs for start in starts
        )


def fit_character_model(
    docs: DataFrame, max_ngrams: int = MAX_NGRAMS
) -> CharacterModel:
    """Fit a character model on the ``text`` column, keeping the ``max_ngrams`` most frequent n-grams.

    Each word counts once per document. Only alphabetic words are used, to avoid learning obfuscations.
    """
    word_pattern = rf"(?<!\S)({LETTER}{{1,{_MAX_WORD_LENGTH}}})[{_PUNCTUATION}]*(?!\S)"
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(word_pattern))
    )
    counts = docs.select(F.explode(words).alias("ngram")).groupBy("ngram").count()
    counts = counts.withColumn(
        "ngram", F.concat(F.lit(_WORD_BOUNDARY), "ngram", F.lit(_WORD_BOUNDARY))
    )

    def count_ngrams(ngrams: Column) -> DataFrame:
        exploded = counts.select(F.explode(ngrams).alias("ngram"), "count")
        return exploded.groupBy("ngram").agg(F.sum("count").alias("count"))

    # Count the longest n-gram ending at each character, then all suffixes of those n-grams.
    ngram, length = F.col("ngram"), F.length("ngram")
    prefix_lengths = F.sequence(F.lit(2), F.least(length, F.lit(NGRAM_ORDER - 1)))
    prefixes = F.transform(prefix_lengths, lambda n: F.left(ngram, n))
    counts = count_ngrams(
        F.concat(
            prefixes, F.regexp_extract_all(ngram, F.lit(f"(?=(.{{{NGRAM_ORDER}}}))."))
        )
    )
    counts = count_ngrams(
        F.transform(F.sequence(F.lit(1), length), lambda n: F.right(ngram, n))
    )
    top_ngrams = (
        counts.orderBy(F.desc("count"), length, "ngram")
        .limit(max_ngrams)
        .toArrow()
        .to_pydict()
    )
    return CharacterModel(dict(zip(top_ngrams["ngram"], top_ngrams["count"])))


def deobfuscate_texts(df: DataFrame, model: CharacterModel) -> DataFrame:
    """Replace the ``text`` column with ``restored``; see :func:`deobfuscate`. Nulls become empty strings."""
    return map_texts(
        df,
        lambda texts: {"restored": deobfuscate(texts.to_pylist(), model)},
        "restored string",
        SLICE_BYTES,
    )


def deobfuscate(texts: Iterable[str], model: CharacterModel) -> list[str]:
    """Return the most likely original of each text, lowercased and with single spaces between words.

    Each distinct word is decoded once. A word is left unchanged if it shows no sign of obfuscation or the
    model contains all of its n-grams.
    """
    step_fn = cache(model.step)

    def decode_span(span: str) -> str:
        return (
            span
            if model.is_familiar(span.rstrip(_PUNCTUATION))
            else viterbi_decode(build_lattice(span), step_fn)
        )

    preprocessed = pa.array(
        [_join_spaced_characters(_normalize_text(text)) for text in texts], pa.string()
    )
    spans, text_indices = split_words(preprocessed)
    encoded = spans.dictionary_encode()
    distinct_spans = pc.replace_substring(encoded.dictionary, _CHAR_JOINER, " ")
    is_suspicious = pc.or_(
        pc.match_substring_regex(distinct_spans, _SUSPICIOUS_CHAR_PATTERN),
        _has_repeated_letter(distinct_spans),
    )
    decoded = pa.array(
        [
            decode_span(span)
            for span in distinct_spans.filter(is_suspicious).to_pylist()
        ],
        pa.string(),
    )
    restored_spans = pc.replace_with_mask(distinct_spans, is_suspicious, decoded).take(
        encoded.indices
    )
    return _join_spans(
        restored_spans, np.bincount(text_indices, minlength=len(preprocessed))
    )


def _join_spaced_characters(text: str) -> str:
    """Join three or more consecutive space-separated characters into one token."""
    return _SPACED_CHARS_PATTERN.sub(
        lambda match: " " + _CHAR_JOINER.join(match[0].split()), " " + text
    )


def _has_repeated_letter(spans: pa.Array) -> np.ndarray:
    (joined,) = _join_spans(spans, [len(spans)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    repeat_indices = np.flatnonzero(code_points[1:] == code_points[:-1])
    letter_repeat_indices = repeat_indices[
        np.strings.isalpha(code_points[repeat_indices].view("U1"))
    ]
    end_offsets = np.cumsum(pc.utf8_length(spans).to_numpy() + 1)
    return (
        np.bincount(
            np.searchsorted(end_offsets, letter_repeat_indices, side="right"),
            minlength=len(spans),
        )
        > 0
    )


def _join_spans(spans: pa.Array, lengths: ArrayLike) -> list[str]:
    """Split spans into consecutive groups of the given lengths and join each group with spaces."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), spans), " "
    ).to_pylist()


def _normalize_text(text: str) -> str:
    return (
        unicodedata.normalize("NFKC", text)
        .lower()
        .replace("\n", " ")
        .replace("\t", " ")
    )


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidates and their costs for each ambiguous character and each unambiguous substring.

    Runs of the same non-digit character are truncated to three.
    """
    collapsed = _REPEATED_CHAR_PATTERN.sub(lambda match: match[1] * 3, span)
    cursor = 0
    for ambiguous_match in _AMBIGUOUS_CHAR_PATTERN.finditer(collapsed):
        character, position = ambiguous_match[0], ambiguous_match.start()
        if position > cursor:
            yield [(collapsed[cursor:position], 0.0)]
        cursor = position + 1
        candidates = [(character, LITERAL_COST if character in LOOKALIKES else 0.0)]
        candidates += [
            (letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
        ]
        if not character.isalnum():
            candidates.append(("", SEPARATOR_COST))
        elif collapsed.endswith(character, 0, position):
            is_elongated = (
                character * 3 in collapsed[max(position - 2, 0) : position + 2]
            )
            candidates.append(("", ELONGATION_COST if is_elongated else DOUBLING_COST))
        yield candidates
    yield [(collapsed[cursor:], 0.0)]


def viterbi_decode(
    lattice: Iterable[list[tuple[str, float]]],
    step_fn: Callable[[str, str], tuple[float, str]],
) -> str:
    """Return the lowest-cost decoding of a lattice, searching all states of :meth:`CharacterModel.step`."""
    paths = {_WORD_BOUNDARY: (0.0, None)}
    for candidates in lattice:
        next_paths = {}
        for previous_state, (path_cost, backpointer) in paths.items():
            for candidate, channel_cost in candidates:
                state, cost = previous_state, path_cost + channel_cost
                for character in candidate:
                    model_cost, state = step_fn(state, character)
                    cost += model_cost
                if state not in next_paths or cost < next_paths[state][0]:
                    next_paths[state] = (cost, (candidate, backpointer))
        paths = next_paths

    final_state = min(
        paths, key=lambda state: paths[state][0] + step_fn(state, _WORD_BOUNDARY)[0]
    )
    best_path, backpointer = [], paths[final_state][1]
    while backpointer:
        candidate, backpointer = backpointer
        best_path.append(candidate)
    return "".join(reversed(best_path))
