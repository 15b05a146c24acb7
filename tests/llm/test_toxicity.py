import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeline.llm import queries
from lakeline.llm.toxicity import (
    build_compressor,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    window_gains,
    split_windows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table,
    add_conflicting_columns,
)

# Synthetic words used as placeholders for insults.
INSULTS = ["grobnik", "zlurg", "snerkwad", "blatzy"]


def insulting(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), 3):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [insulting(n) if n % 5 == 0 else prose(n, 20 + n % 150) for n in range(400)]
    rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return add_conflicting_columns(documents(spark, texts)), create_labelled_df(
        spark, rows
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_each_dictionary_compresses_windows_of_its_class_better(model):
    gains = window_gains(model.toxic_dictionary, model.ordinary_dictionary)
    *clean_gains, toxic_gain = gains.of(split_windows(f"{prose(1000, 200)} Zlurg!"))
    assert (
        toxic_gain >= 3 and max(clean_gains) < toxic_gain and np.mean(clean_gains) < -1
    )


def test_scores_match_brute_force_reference(model):
    evidence_by_gain = dict(zip(*model.gain_evidence))

    def compressed_size(word: str, dictionary: bytes) -> int:
        return len(
            build_compressor(dictionary).compress(f" {word} ".encode() + bytes(24))
        )

    def reference_score(words: list[str]) -> float:
        gains = [
            compressed_size(word, model.ordinary_dictionary)
            - compressed_size(word, model.toxic_dictionary)
            for word in words
        ]
        bounds = range(len(words) + 1)
        max_evidence = max(
            sum(evidence_by_gain[gain] for gain in gains[start:end])
            for end in bounds
            for start in bounds
        )
        log_odds = model.weights @ [
            math.asinh(max_evidence - math.log(len(words) + 1)),
            1,
        ]
        return 1 / (1 + math.exp(-log_odds))

    texts = [
        generate_text(seed, 25)
        for seed in range(3000, 3004)
        for generate_text in (prose, insulting)
    ]
    assert np.allclose(
        model.scores(texts), [reference_score(text.split()) for text in texts]
    )


def test_classifies_unseen_toxic_and_clean_texts(model):
    assert model.scores(insulting(seed) for seed in range(1000, 1100)).min() > 0.5
    assert (
        model.scores(prose(seed, 3 * seed - 2990) for seed in range(1000, 1200)).max()
        < 0.5
    )


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_text = prose(2000, 20_000)
    scores = model.scores(
        [clean_text, f"{clean_text} {insulting(2001)} {insulting(2002)}"]
    )
    assert scores[0] < 0.5 < scores[1]


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = fit_toxicity_model(*(df.repartition(7) for df in training))
    assert retrained_model.toxic_dictionary == model.toxic_dictionary
    assert np.allclose(retrained_model.weights, model.weights)


def test_scores_edge_case_documents_and_preserves_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, insulting(5)), (3, "one")]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    scored_rows = score_toxicity(docs, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.score for row in scored_rows if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    retained_rows = drop_toxic(docs, model).collect()
    assert sorted(retained_rows, key=str) == sorted(
        docs.filter("doc_id IS NOT NULL").collect(), key=str
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(1, 1), (2, 0)]])
def test_drops_nothing_without_usable_training_examples(spark, labels):
    docs = documents(spark, ["some words", None, ""])
    assert (
        drop_toxic(
            docs, fit_toxicity_model(docs, create_labelled_df(spark, labels))
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, training):
    docs, labels = training
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_model = queries.train_toxicity_model(
        docs, labels.withColumn("toxic", flipped_label)
    )
    assert np.array_equal(
        flipped_model.weights, queries.train_toxicity_model(docs, labels).weights
    )


def test_accuracy_on_held_out_documents(spark, large_dir):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    held_out = [
        x for x in read_table(large_dir, "labels") if rows[x["doc_id"]].held_out
    ]
    predictions_by_label = [
        [rows[x["doc_id"]].predicted for x in held_out if x["toxic"] == label]
        for label in (0, 1)
    ]
    assert np.mean(predictions_by_label[0]) < 0.015
    assert np.mean(predictions_by_label[1]) > 0.8
