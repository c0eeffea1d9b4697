"""Test deobfuscation, and toxicity scoring on unseen texts. All insults are synthetic."""

import random
import re
import zlib
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, run_sql, table
from tillwise.llm import deobfuscation
from tillwise.llm.deobfuscation import (
    CharacterModel,
    viterbi_decode,
    fit_character_model,
    build_lattice,
    deobfuscate,
    deobfuscate_texts,
)
from tillwise.llm.queries import read_table, toxicity_scores
from tillwise.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tillwise.operators import sizes

INSULTS = ["snollig", "clotbrain", "twazzle"]
OBFUSCATION_CASES = {
    "5n0ll1g": "snollig",
    "$NOLLIG!": "snollig!",
    "snooooollllig": "snollig",
    "ssnnoollig": "snollig",
    "c l o t b r a i n": "clotbrain",
    "c.l.o.t.b.r.a.i.n": "clotbrain",
    "cl0t_br@in": "clotbrain",
    "t w 4 z z l 3.": "twazzle.",
    "tw*zzle": "twazzle",
    "twа​zzlе": "twazzle",
    "ｔｗａｚｚｌｅ": "twazzle",
}


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model on texts where one in five contains an insult, plus many near-duplicates of one toxic text."""
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 60)}{rng.choice(INSULTS) * (i % 5 == 0)} {generate_text(rng, 9)}"
        for i in range(500)
    ]
    texts += [f"{texts[0]} bystander {i}" for i in range(60)]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 500)) for doc_id in range(len(texts))
    ]
    return fit_toxicity_model(
        documents(spark, enumerate(texts)),
        labels(spark, [*label_rows, (0, 0), (1, None)]),
    )


@pytest.mark.parametrize(("written", "meant"), OBFUSCATION_CASES.items())
def test_deobfuscate_restores_original_words(model, written, meant):
    assert deobfuscate([f"Kale {written}\nmino"], model.spelling) == [
        f"kale {meant} mino"
    ]


def test_deobfuscate_preserves_numbers_punctuation_and_nearly_all_unknown_words(model):
    numbers_and_punctuation = "2024, 1000000 555-0100 (kale) kale,mino"
    assert deobfuscate([numbers_and_punctuation], model.spelling) == [
        numbers_and_punctuation
    ]
    text = generate_text(random.Random(1), 20_000)
    changed_words = Counter(text.split()) - Counter(
        deobfuscate([text], model.spelling)[0].split()
    )
    assert changed_words.total() < 0.003 * 20_000


@pytest.mark.parametrize(
    "span", ["5n0ll1g", "k a l e", "t1-$e!", "baaa*", "11", "*1*|*", "q1x0жж"]
)
def test_viterbi_finds_minimum_cost_path(model, span):
    def path_cost(path) -> float:
        words = [
            f" {word} "
            for word in re.findall(
                r"[^\W\d_]+", "".join(candidate for candidate, _ in path)
            )
        ]
        ngrams = [
            word[:end][-deobfuscation.NGRAM_ORDER :]
            for word in words
            for end in range(2, len(word) + 1)
        ]
        return sum(channel_cost for _, channel_cost in path) + sum(
            map(model.spelling.cost, ngrams)
        )

    costs = [
        ("".join(candidate for candidate, _ in path), path_cost(path))
        for path in product(*build_lattice(span))
    ]
    decoded = viterbi_decode(build_lattice(span), model.spelling.step)
    min_cost = min(cost for _, cost in costs)
    assert min(cost for text, cost in costs if text == decoded) == pytest.approx(
        min_cost
    )


def test_character_model_counts_alphabetic_words_once_per_text(spark):
    fitted_model = fit_character_model(
        documents(spark, enumerate(["Banana banana, a n0t", "a éclair.", None]))
    )
    words = [" banana ", " a ", " a ", " éclair "]
    prefixes = [word[:end] for word in words for end in range(2, len(word) + 1)]
    ngrams = [
        prefix[-n:] for prefix in prefixes for n in range(1, min(len(prefix), 5) + 1)
    ]
    expected = CharacterModel(Counter(ngrams))
    for ngram in [*ngrams, " n0t", "xyz"]:
        assert fitted_model.cost(ngram) == pytest.approx(expected.cost(ngram))


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    rng = random.Random(2)
    toxic = [
        f"{generate_text(rng, 50)}{variant} {generate_text(rng, 50)}"
        for variant in [*OBFUSCATION_CASES, "clotbrains"]
    ]
    toxic.append(generate_text(rng, 100_000) + "5n0ll1g")
    non_toxic = [
        *EDGE_CASE_TEXTS,
        "a bystander",
        "x1" * 20_000,
        generate_text(rng, 100_000),
    ]
    non_toxic += [generate_text(rng, 99) for _ in range(99)]
    rows = [(1, text) for text in toxic] + [(None, text) for text in non_toxic]
    scored_df = score_toxicity(documents(spark, rows), model)
    expected = [(1, 1.0)] * len(toxic) + [(None, 0.0)] * len(non_toxic)
    assert_same_rows(scored_df.select("doc_id", F.round("score")), expected)


def test_word_can_be_toxic_only_when_repeated(spark):
    rng = random.Random(3)

    def make_text(mention_count: int) -> str:
        return " grub ".join(generate_text(rng, 20) for _ in range(mention_count + 1))

    mention_counts = [0, 0, 0, 1, 3] * 60
    labels_df = labels(
        spark, [(doc_id, int(count > 1)) for doc_id, count in enumerate(mention_counts)]
    )
    fitted_model = fit_toxicity_model(
        documents(spark, enumerate(map(make_text, mention_counts))), labels_df
    )
    unseen_texts = [make_text(0), make_text(1), make_text(2), f"{make_text(1)} g r u b"]
    assert [round(score) for score in fitted_model.scores(unseen_texts)] == [0, 0, 1, 1]


def test_training_uses_every_labelled_text_in_large_corpus(spark):
    """Each of the 400 toxic texts has a unique word, so skipping any text leaves a cue out of the model."""
    encoded_id = F.concat(
        F.lit("q"), F.translate(F.col("id").cast("string"), "0123456789", "bcdfghjklm")
    )
    text = F.regexp_replace(encoded_id, "(.)", "$1a")
    df = spark.range(120_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    df = df.withColumn("toxic", (F.col("doc_id") % 300 == 0).cast("int"))
    fitted_model = fit_toxicity_model(df.drop("toxic"), df.drop("text"))
    assert {
        f" {row.text} " for row in df.filter("toxic = 1").collect()
    } <= fitted_model.chances.keys()


def test_model_is_unchanged_when_cue_sets_are_too_large_to_collect(spark, monkeypatch):
    rng = random.Random(4)
    suffixes = [" ".join(rng.sample(INSULTS, i % 3)) * (i % 4 == 0) for i in range(200)]
    docs_df = documents(
        spark, enumerate(f"{generate_text(rng, 40)} {suffix}" for suffix in suffixes)
    )
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)])
    local_model = fit_toxicity_model(docs_df, labels_df)
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    distributed_model = fit_toxicity_model(docs_df, labels_df)
    assert local_model.chances and distributed_model.chances == pytest.approx(
        local_model.chances, rel=1e-9
    )
    assert distributed_model.leak == pytest.approx(local_model.leak, rel=1e-9)


def test_deobfuscate_texts_restores_every_row(spark, model):
    restored_df = deobfuscate_texts(
        documents(spark, [(1, "Kale 5n0ll1g"), (2, None)]), model.spelling
    )
    assert_same_rows(
        restored_df.select("doc_id", "restored"), [(1, "kale snollig"), (2, "")]
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = toxicity_scores(spark, sample_dir).collect()
    toxic_labels = dict(
        run_sql(sample_dir, "labels", "SELECT doc_id, toxic FROM labels")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    confusion = Counter(
        (toxic_labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)


def test_empty_input_returns_no_rows_and_single_class_gives_constant_scores(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some wooords"), (2, None)])
    assert score_toxicity(
        empty_df, fit_toxicity_model(empty_df, labels(spark, []))
    ).isEmpty()
    single_class_model = fit_toxicity_model(docs_df, labels(spark, [(2, 0)]))
    assert_same_rows(
        score_toxicity(docs_df, single_class_model), [(1, 0.25), (2, 0.25)]
    )
