import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeline.llm import queries
from lakeline.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    Rule,
    estimate_cost_per_pass,
    evaluate_documents,
    filter_by_quality,
    n_repeat_words,
    order_rules,
    plan_cascade,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table,
    add_conflicting_columns,
)

# One synthetic text per rule that fails only that rule.
FAILING_TEXT_BY_RULE = {
    "too_short": prose(1, 19),
    "repetitive": f"{prose(2, 16)} {prose(3, 68)} {prose(2, 16)}",
    "symbols": prose(4).replace(" ", "# "),
    "repeated_lines": "\n".join(
        f"{prose(seed, 9)}\nmenu\nmenu" for seed in range(10, 20)
    ),
    "short_words": " ".join(prose(5, 20).replace(" ", "")),
    "long_words": " ".join(prose(seed, 9).replace(" ", "") for seed in range(30, 60)),
    "few_letters": " ".join(str(number**3) for number in range(20, 60)),
    "shouting": prose(6).upper(),
}
PASSING_TEXTS = [
    prose(7, 20),
    f"{prose(2, 15)} {prose(3, 70)} {prose(2, 15)}",
    prose(8, 30_000),
]


def test_each_rule_rejects_its_failing_text_and_valid_texts_pass(spark):
    assert list(FAILING_TEXT_BY_RULE) == [rule.name for rule in RULES]
    result = evaluate_documents(
        documents(spark, [*FAILING_TEXT_BY_RULE.values(), *PASSING_TEXTS])
    ).orderBy("doc_id")
    assert [row.rejected_by for row in result.collect()] == [
        *FAILING_TEXT_BY_RULE,
        None,
        None,
        None,
    ]


def count_repeated_words(words: list) -> int:
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    return len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )


def reference_quality_results(text: str) -> tuple:
    """Return the query's expected metrics and pass/fail flags for a text, evaluating every rule."""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().strip()]
    n_words = len(words)
    n_chars = sum(map(len, words))
    n_repeated = count_repeated_words(words)
    n_symbols, n_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    category_counts = Counter(map(unicodedata.category, text))
    n_letters = sum(
        count for category, count in category_counts.items() if category[0] in "LM"
    )
    base_failed = n_words < 20 or 100 * n_repeated > 30 * n_words
    checks = [
        4 * n_symbols <= n_words,
        2 * n_duplicate_lines <= len(lines),
        2 * n_words <= n_chars <= 20 * n_words,
    ]
    checks += [2 * category_counts["Lu"] <= n_chars <= 2 * n_letters]
    return (
        n_words,
        n_chars,
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        base_failed,
        not base_failed and all(checks),
    )


def test_repeated_word_count_matches_reference(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", k=size)) for size in [*range(12), *range(20, 200, 3)]
    ]
    actual = dict(
        documents(spark, texts).select("text", n_repeat_words(F.col("text"))).collect()
    )
    assert actual == {text: count_repeated_words(text.split()) for text in texts}


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    rules = [Rule(name, (), None) for name in ("dear", "cheap", "twin", "rare", "idle")]
    outcomes = Counter({(1, 1, 1, 0, 0): 30, (1, 0, 0, 0, 0): 30, (0, 0, 0, 1, 0): 5})
    outcomes[0, 0, 0, 0, 0] = 35
    ordered = order_rules(rules, [50, 1, 2, 3, 1], outcomes)
    assert [e.rule.name for e in ordered] == ["cheap", "rare", "dear", "idle", "twin"]
    assert [e.selectivity for e in ordered] == [0.3, 0.05, 0.6, 0, 0.3]


@pytest.mark.parametrize("cost", [0.01, 0.1, 1.0, 5.0])
def test_cost_estimate_tolerates_scheduling_overhead_and_delayed_job(cost):
    rng, trials = random.Random(0), []

    def simulate_duration(repeats: int) -> float:
        delay = rng.uniform(0, 0.1) if trials else 30
        trials.append(repeats)
        return 2 + delay + cost * repeats

    assert estimate_cost_per_pass(
        simulate_duration, overhead=lambda _: 2
    ) == pytest.approx(cost, rel=0.1)
    assert cost * max(trials) <= 8


def test_cascade_orders_slow_rule_last(spark):
    def expensive_metric(text):
        numbers = F.sequence(F.lit(1), F.lit(50_000))
        return F.array_max(F.transform(numbers, lambda number: F.hash(number, text)))

    slow_rule = Rule("slow", (expensive_metric,), lambda max_hash: max_hash > 0)
    docs = documents(spark, [prose(seed, 5) for seed in range(400)])
    assert [e.rule for e in plan_cascade(docs, [slow_rule, TOO_SHORT], (), 400)] == [
        TOO_SHORT,
        slow_rule,
    ]


def test_cascade_short_circuits_on_rejected_documents(spark):
    def raise_on_unsampled(text):
        return F.when(text == "unsampled", F.raise_error("evaluated")).otherwise(0)

    docs = documents(spark, [*(prose(seed, 5) for seed in range(300)), "unsampled"])
    raising_rule = Rule("touchy", (raise_on_unsampled,), lambda value: value > 0)
    assert (
        filter_by_quality(docs, [raising_rule, TOO_SHORT], sample_rows=5).collect()
        == []
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    valid_rows = [
        (None, PASSING_TEXTS[0]),
        (50, PASSING_TEXTS[1]),
        (50, PASSING_TEXTS[1]),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *valid_rows])
    )
    expected = add_conflicting_columns(documents(spark, valid_rows)).collect()
    assert sorted(filter_by_quality(docs).collect(), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_query_matches_sql_and_reference_without_python_udfs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.document_quality(spark, data_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result, queries.DOCUMENT_QUALITY_SQL, data_dir)
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table(data_dir, "documents")
    }
    assert all(
        row[1:] == reference_quality_results(texts[row.doc_id])
        for row in result.collect()
    )


def test_rules_agree_with_labels_for_documents_passing_base_rules(spark, large_dir):
    rows = {
        row.doc_id: row for row in queries.document_quality(spark, large_dir).collect()
    }
    labels = [
        x for x in read_table(large_dir, "labels") if not rows[x["doc_id"]].base_failed
    ]
    kept_by_label = [
        [rows[x["doc_id"]].kept for x in labels if x["quality"] == quality]
        for quality in (0, 1)
    ]
    assert sum(kept_by_label[0]) / len(kept_by_label[0]) < 0.1
    assert sum(kept_by_label[1]) / len(kept_by_label[1]) > 0.995
