"""Tests for language identification on three synthetic languages and held-out sample documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeline.llm import language_id, queries
from lakeline.llm.language_id import (
    FtrlParams,
    fit_temperature,
    fit_language_model,
    identify_languages,
    count_ngrams,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table,
    add_conflicting_columns,
)

SYLLABLES = {"aa": "an ber co da el", "bb": "na reb oc da le", "cc": "ко да ми 漢 字"}


def generate_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


ROWS = [
    (n, generate_text(language, n), language)
    for n, language in enumerate([*SYLLABLES, "aa"] * 60)
]
IGNORED_ROWS = [(None, None, "aa"), (1, "12 34", "dd"), (2, "some words", None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        add_conflicting_columns(create_labelled_df(spark, ROWS + IGNORED_ROWS)), 100
    )


@pytest.mark.parametrize("piece_chars", [1, 2, 7, 1 << 18])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, piece_chars):
    text = " abracadabra 😀 abra "
    ngrams = Counter(
        text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)
    )
    unchunked_counts = count_ngrams(text.strip(), 1 << 20)
    monkeypatch.setattr(language_id, "PIECE_CHARS", piece_chars)
    assert np.array_equal(count_ngrams(text.strip().upper(), 1 << 20), unchunked_counts)
    assert sorted(unchunked_counts[1]) == sorted(ngrams.values())


def test_idf_includes_rows_outside_training_sample(model):
    doc_freqs = Counter(
        f for _, text, _ in ROWS for f in count_ngrams(text, len(model.idf))[0]
    )
    expected = [1 + math.log((1 + len(ROWS)) / (1 + n)) for n in doc_freqs.values()]
    assert np.allclose(model.idf[list(doc_freqs)], expected)


def test_ftrl_update_matches_per_coordinate_formula_from_paper():
    ftrl = FtrlParams(0.5, 1.0, 0.05, 0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((6, 2, 3))
    z = np.zeros((6, 3))
    n = np.zeros((6, 3))

    def compute_weight(i: int, k: int) -> float:
        if abs(z[i, k]) <= ftrl.l1:
            return 0.0
        learning_rate = 1 / ((ftrl.beta + math.sqrt(n[i, k])) / ftrl.alpha + ftrl.l2)
        return -learning_rate * (z[i, k] - math.copysign(ftrl.l1, z[i, k]))

    for label in rng.integers(3, size=50):
        features, values = rng.choice(6, 3, replace=False), rng.random(3)
        ftrl.learn(state, features, values, label)
        exp_logits = [
            math.exp(values @ [compute_weight(i, k) for i in features])
            for k in range(3)
        ]
        for i, value in zip(features, values):
            for k in range(3):
                gradient = (exp_logits[k] / sum(exp_logits) - (k == label)) * value
                sigma = (
                    math.sqrt(n[i, k] + gradient**2) - math.sqrt(n[i, k])
                ) / ftrl.alpha
                z[i, k] += gradient - sigma * compute_weight(i, k)
                n[i, k] += gradient**2
    assert np.allclose(state, np.stack([z, n], axis=1))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_classifies_unseen_texts_without_truncation(model):
    languages = [*SYLLABLES] * 30
    predictions, scores = model.predict(
        [generate_text(language, 1_000 + n) for n, language in enumerate(languages)]
    )
    assert (
        model.languages == [*SYLLABLES]
        and list(predictions) == languages
        and scores.min() > 0.8
    )
    assert model.predict([f"{'12 ' * 100_000} {generate_text('cc', 1, 90_000)}"])[
        0
    ] == ["cc"]


def test_stronger_l1_penalty_gives_sparser_model(spark, model):
    sparse_model = fit_language_model(
        create_labelled_df(spark, ROWS), 100, optimiser=FtrlParams(l1=0.2)
    )
    assert 0 < len(sparse_model.active) < len(model.active) / 2


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_language_model(
        create_labelled_df(spark, ROWS[::-1]).repartition(5), 100
    )
    assert np.allclose(repartitioned_model.weights, model.weights, atol=1e-5)


def test_classifies_edge_case_documents_and_preserves_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "12 ² ¿? 😀"), (3, "one")]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    result = identify_languages(docs, model).collect()
    assert len(result) == len(rows) and all(row.row == "row" for row in result)
    for row in result:
        if row.doc_id in (0, 1, 2, None):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1


@pytest.mark.parametrize(
    ("rows", "expected"), [(IGNORED_ROWS, ("und", 0)), (ROWS[:1], ("aa", 1))]
)
def test_handles_zero_or_one_usable_training_example(spark, rows, expected):
    model = fit_language_model(create_labelled_df(spark, rows))
    assert identify_languages(documents(spark, ["word"]), model).first()[2:] == expected


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="feature bits"):
        fit_language_model(
            create_labelled_df(spark, [(n, "a", str(n)) for n in range(200)])
        )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.document_languages(spark, empty_corpus).collect() == []


def test_accuracy_and_calibration_on_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(large_dir, "documents")
    }
    rows = queries.document_languages(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.lang_pred != "und"]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert len(rows) == len(true_labels) and accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.01)
