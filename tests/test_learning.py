"""Tests for the ML models. Predictive performance is evaluated on held-out rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, pstdev

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeline.learning import models
from lakeline.learning.anomalies import flag_anomalies
from lakeline.learning.duplicates import score_pairs
from lakeline.learning.imputation import estimate_income, propose_person_type
from lakeline.learning.segments import segment_customers
from lakeline.queries import learning
from lakeline.queries.inputs import RUN_DATE, full_load
from lakeline.schema import CUSTOMER, CUSTOMER_VERSION
from lakeline.sources.registry import load
from tests.brute_force import table
from tests.made_up import customer, create_df


def assert_halves_baseline_error(rows: list[tuple[str, object, object]]) -> None:
    """``rows`` are (split, label, prediction); the baseline predicts the majority class."""
    majority = Counter(
        label for split, label, _ in rows if split == "train"
    ).most_common(1)[0][0]
    test_rows = [
        (label, predicted) for split, label, predicted in rows if split == "test"
    ]
    assert len(test_rows) >= 200
    assert 2 * sum(t != p for t, p in test_rows) <= sum(
        t != majority for t, _ in test_rows
    )


def test_duplicate_classifier_beats_baseline(spark, large_dir):
    labels = {
        row["review_id"]: row["same_customer"]
        for row in table(large_dir, "match_reviews")
    }
    rows = learning.learned_duplicate_match(spark, large_dir).collect()
    assert_halves_baseline_error(
        [(r.split, labels[r.review_id], r.predicted_same) for r in rows]
    )


def test_match_probability_is_symmetric(spark, sample_dir):
    reviews_df = load(spark, sample_dir, "match_reviews")
    customers_df = full_load(spark, sample_dir)
    swapped_df = reviews_df.toDF(
        "review_id", "cod_cliente_b", "cod_cliente_a", "same_customer"
    )
    original_scores, swapped_scores = (
        {
            row.review_id: row.match_probability
            for row in score_pairs(df, customers_df).collect()
        }
        for df in (reviews_df, swapped_df)
    )
    assert original_scores == pytest.approx(swapped_scores, abs=1e-9)


def test_person_type_classifier_beats_baseline(spark, sample_dir):
    rows = learning.learned_person_type(spark, sample_dir).collect()
    assert_halves_baseline_error(
        [(row.split, row.tp_pessoa, row.predicted_type) for row in rows]
    )


def test_income_regression_beats_baseline(spark, sample_dir):
    rows = learning.learned_income_estimate(spark, sample_dir).collect()
    train_mean = fmean(math.log(row.vl_renda) for row in rows if row.split == "train")
    test_rows = [
        (math.log(r.vl_renda), math.log(r.renda_estimada))
        for r in rows
        if r.split == "test"
    ]
    rmse = math.sqrt(fmean((label - predicted) ** 2 for label, predicted in test_rows))
    assert len(test_rows) >= 200
    assert rmse <= 0.85 * math.sqrt(
        fmean((label - train_mean) ** 2 for label, _ in test_rows)
    )


@pytest.mark.parametrize(
    ("model", "label", "other_value", "estimate"),
    [
        (propose_person_type, "tp_pessoa", "PJ", "pj_probability"),
        (estimate_income, "vl_renda", 123456.0, "renda_estimada"),
    ],
    ids=["person type", "income"],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, model, label, other_value, estimate
):
    customers_df = full_load(spark, sample_dir)
    is_held_out = F.col("cod_cliente") % 5 == 0
    altered_df = customers_df.withColumn(
        label, F.when(is_held_out, other_value).otherwise(F.col(label))
    )
    original_predictions, altered_predictions = (
        dict(model(df, RUN_DATE).select("cod_cliente", estimate).collect())
        for df in (customers_df, altered_df)
    )
    assert original_predictions == pytest.approx(
        altered_predictions, rel=1e-6, abs=1e-9
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_every_row_gets_valid_prediction(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    num_customers = len(table(data_dir, "customer_full_load"))
    types = learning.learned_person_type(spark, data_dir).collect()
    assert len(types) == num_customers and all(
        0 <= row.pj_probability <= 1 for row in types
    )
    incomes = learning.learned_income_estimate(spark, data_dir).collect()
    assert len(incomes) == num_customers and all(
        0 < row.renda_estimada < math.inf for row in incomes
    )
    pairs = learning.learned_duplicate_match(spark, data_dir).collect()
    assert len(pairs) == len(table(data_dir, "match_reviews"))
    assert all(row.predicted_same == (row.match_probability >= 0.5) for row in pairs)


def test_models_handle_constant_or_missing_labels(spark):
    companies_df = create_df(
        spark, [customer(key, tp_pessoa="PJ") for key in range(8)], CUSTOMER
    )
    predictions = propose_person_type(companies_df, RUN_DATE).collect()
    assert {row.predicted_type for row in predictions} == {"PJ"}
    unlabelled_df = create_df(spark, [customer(1, vl_renda=None)], CUSTOMER)
    assert estimate_income(unlabelled_df, RUN_DATE).first().renda_estimada > 0


def test_classifier_works_after_session_has_observed_metrics(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    rows = [customer(key, tp_pessoa="PJ" if key % 2 else "PF") for key in range(20)]
    predictions = propose_person_type(
        create_df(spark, rows, CUSTOMER), RUN_DATE
    ).collect()
    assert len(predictions) == 20 and all(
        0 < row.pj_probability < 1 for row in predictions
    )


def assert_valid_segments(rows: list, num_segments: int) -> None:
    clusters = defaultdict(list)
    for row in rows:
        centroid = (row.centre_age_z, row.centre_income_z)
        clusters[row.segment, centroid].append((row.age_z, row.income_z))
    assert sorted(segment_id for segment_id, _ in clusters) == list(
        range(1, num_segments + 1)
    )
    for (_, centroid), points in clusters.items():
        assert math.dist(centroid, map(fmean, zip(*points))) <= 0.05
        for point in points:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, c) for _, c in clusters) + 1e-9
            )


def test_k_means_segments_have_low_distortion(spark, sample_dir):
    rows = learning.customer_segments(spark, sample_dir).collect()
    assert_valid_segments(rows, 6)
    assert fmean(math.dist(row[1:3], row[4:6]) ** 2 for row in rows) <= 0.6
    for z_scores in zip(*[row[1:3] for row in rows]):
        assert (fmean(z_scores), pstdev(z_scores)) == pytest.approx((0, 1), abs=1e-9)


@pytest.mark.parametrize(
    ("incomes", "segments"),
    [([], 0), ([0.1] * 9, 1), ([1.0, 2.0, 2.0], 2), ([*range(1000, 1005), 1e9], 6)],
    ids=["none", "all alike", "two points", "six points in two cells"],
)
def test_segmentation_handles_few_distinct_points(spark, incomes, segments):
    too_old = customer(-2, dt_nascimento_cliente=date(1900, 1, 1))
    invalid_rows = [customer(-1, vl_renda=math.nan), too_old]
    customers = [
        customer(key, vl_renda=income) for key, income in enumerate(incomes)
    ] + invalid_rows
    rows = segment_customers(create_df(spark, customers, CUSTOMER), RUN_DATE).collect()
    assert len(rows) == len(incomes) and all(row.age_z == 0 for row in rows)
    assert_valid_segments(rows, segments)


def test_flags_injected_anomalies_with_few_false_positives(spark):
    rng = random.Random(6)

    def make_version(seq: int, delivery_date: date, **overrides) -> dict:
        defaults = {
            "vl_renda": rng.lognormvariate(8, 0.5),
            "dt_nascimento_cliente": date(1950, 1, 1)
            + timedelta(days=rng.randrange(19_000)),
            "num_casa_cliente": rng.randrange(1, 3000),
            "telefone_cliente": f"(11)9{rng.randrange(1000, 9999)}-{rng.randrange(1000, 9999)}",
        }
        return {
            "seq": seq,
            **customer(seq, **{**defaults, **overrides}),
            "dt_arquivo": delivery_date,
        }

    # Deliberately implausible values that still pass all the quality rules.
    anomalies = [
        {"vl_renda": 9999999.99},
        {"vl_renda": -2500.0},
        {"dt_nascimento_cliente": date(1900, 1, 1)},
        {"nm_cliente": " "},
        {"nm_rua_cliente": "a pasted note " * 200},
        {"telefone_cliente": "(00)00000-0000"},
    ]
    rows = [make_version(seq, date(2025, 6, 1)) for seq in range(1000, 4000)]
    rows += [make_version(seq, RUN_DATE) for seq in range(100, 600)]
    rows += [
        make_version(seq, RUN_DATE, **overrides)
        for seq, overrides in enumerate(anomalies)
    ]
    rows += [
        make_version(
            90, RUN_DATE, dt_nascimento_cliente=date(1940, 5, 5), vl_renda=20_000.0
        )
    ]
    rows += [make_version(99, RUN_DATE, vl_renda=9999999.99, tp_pessoa="pf")]
    flagged = flag_anomalies(
        create_df(spark, rows, CUSTOMER_VERSION), RUN_DATE, RUN_DATE
    ).collect()
    flagged_seqs = {row.seq for row in flagged}
    assert set(range(len(anomalies))) <= flagged_seqs and flagged_seqs.isdisjoint(
        [90, 99]
    )
    assert len(flagged_seqs) - len(anomalies) <= 5


def test_flagged_anomalies_agree_with_data_steward_reviews(spark, large_dir):
    versions = table(large_dir, "customer_versions")
    delivered = {row["seq"]: row for row in versions if row["dt_arquivo"] == RUN_DATE}
    flagged = learning.learned_quality_anomalies(spark, large_dir).collect()
    assert 0 < len(flagged) < 0.06 * len(delivered)

    def get_flagged_values(feature: str, column: str) -> set:
        return {
            delivered[row.seq][column] for row in flagged if feature in row.odd_traits
        }

    assert get_flagged_values("age", "dt_nascimento_cliente") == {date(1900, 1, 1)}
    assert get_flagged_values("income", "vl_renda") == {9999999.99}
    labels = {
        row["seq"]: row["implausible"] for row in table(large_dir, "version_reviews")
    }
    flagged_labels = [
        labels[row.seq] for row in flagged if labels.get(row.seq) is not None
    ]
    assert sum(flagged_labels) / len(flagged_labels) > 0.75


def test_fit_raises_when_iteration_limit_is_reached(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(models, "ITERATION_LIMIT", 15)
    with pytest.raises(RuntimeError, match="not converged"):
        learning.learned_person_type(spark, sample_dir)


def test_segmentation_logs_when_distortion_stays_high(
    spark, sample_dir, monkeypatch, caplog
):
    monkeypatch.setattr("lakeline.learning.segments.EXPECTED_DISTORTION", 0.6)
    monkeypatch.setattr("lakeline.learning.segments.MAX_STARTS", 2)
    learning.customer_segments(spark, sample_dir)
    assert "the best of 2 starts" in caplog.text
