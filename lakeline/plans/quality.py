"""Customer data quality rules, reports and metrics."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.dates import partition_date_col, day, instant
from lakeline.functions.text import PHONE_PATTERN
from lakeline.functions.values import explode_rows, true_condition_names
from lakeline.operators.joins import join_null_safe
from lakeline.operators.ranking import count_per_key, first_per_group
from lakeline.operators.rules import (
    SCORE_COLUMN,
    VERDICT_COLUMN,
    Rule,
    apply_rules,
    failed_rule_names,
    matches_regex,
    at_most,
    one_of,
    all_not_null,
    required_when,
    score,
    all_passed,
)
from lakeline.operators.totals import sum_by_key, sum_where
from lakeline.plans.geography import with_region
from lakeline.plans.history import filter_keyed
from lakeline.plans.layers import (
    days_within,
    delivery_dates,
    nullify_malformed_phone,
    latest_versions,
    rename_phone,
    silver_validity_periods,
)
from lakeline.schema import (
    BIRTH_DATE,
    CITY_NAME,
    COMPANY,
    INDIVIDUAL,
    KEY,
    NAME,
    PERSON_TYPE,
    PHONE,
    PROCESSING_DATE,
    REGION,
    STATE,
    STREET,
    VERSION_DATE,
    VERSION_ORDER,
)

# Maps each published pass rate (a fraction from 0 to 1) to the rule it measures.
PASS_RATES = {
    "pct_telefone_valido": "is_telefone_valido",
    "pct_endereco_completo": "is_endereco_minimo",
    "pct_com_contato": "has_contato",
}


def customer_rules(as_of: date | Column | None = None) -> list[Rule]:
    """Return the eight rules for normalised customer records as of ``as_of`` (today by default).

    A null phone or birth date passes the validity rules because the completeness and consistency
    rules cover those cases. Only a null person type produces a null rule result and score.
    """
    as_of_col = day(as_of)
    is_individual = F.col(PERSON_TYPE) == INDIVIDUAL
    return [
        Rule("is_nome_preenchido", "completeness", all_not_null(NAME)),
        Rule("is_endereco_minimo", "completeness", all_not_null(CITY_NAME, STREET)),
        Rule("has_contato", "completeness", all_not_null(PHONE)),
        Rule(
            "is_telefone_valido",
            "validity",
            matches_regex(PHONE, PHONE_PATTERN, on_null=True),
        ),
        Rule(
            "is_dt_nascimento_valida",
            "validity",
            at_most(BIRTH_DATE, as_of_col, on_null=True),
        ),
        Rule(
            "is_tp_pessoa_valido",
            "validity",
            one_of(PERSON_TYPE, [INDIVIDUAL, COMPANY], None),
        ),
        Rule("is_consistente", "consistency", required_when(is_individual, BIRTH_DATE)),
        Rule("is_atual", "timeliness", at_most(VERSION_DATE, as_of_col, on_null=False)),
    ]


def quality_score(as_of: date) -> Column:
    """Return a column with the number of rules that each row passes."""
    return score([rule.test for rule in customer_rules(as_of)]).alias(SCORE_COLUMN)


def quality_report(
    customers: DataFrame, as_of: date | Column | None = None
) -> DataFrame:
    """Add the result of every rule, the quality score and the overall validity flag to each row."""
    return apply_rules(customers, customer_rules(as_of))


def aggregate_quality_counts(
    report: DataFrame, group_cols: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Aggregate the counts used to compute the metrics, weighting each row by ``weight``.

    The counts are additive: results for disjoint sets of rows can be summed column by column.
    """
    weight = F.lit(1) if weight is None else weight
    return report.groupBy(*group_cols).agg(
        sum_where(F.lit(True), weight).alias("rows"),
        sum_where(F.col(VERDICT_COLUMN), weight).alias("valid_rows"),
        sum_where(F.col(SCORE_COLUMN).isNotNull(), weight).alias("scored_rows"),
        F.sum(F.col(SCORE_COLUMN) * weight).alias("points"),
        *[sum_where(F.col(rule), weight).alias(rule) for rule in PASS_RATES.values()],
    )


def quality_count_terms(as_of: date) -> dict[str, Column]:
    """Return the per-row terms of :func:`aggregate_quality_counts`, to be summed during a write."""
    conditions = {rule.name: rule.test for rule in customer_rules(as_of)}
    row_score = score(list(conditions.values()))
    terms = {
        "rows": F.lit(1),
        "valid_rows": all_passed(list(conditions.values())),
        "scored_rows": row_score.isNotNull(),
        "points": row_score,
        **{rule: conditions[rule] for rule in PASS_RATES.values()},
    }
    return {
        name: F.coalesce(term.cast("int"), F.lit(0)) for name, term in terms.items()
    }


def metrics_from_observed_counts(
    spark: SparkSession, counts: Mapping[str, int]
) -> DataFrame:
    """Build a single row of metrics from the sums of :func:`quality_count_terms`."""
    columns = [
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    ]
    return metrics_from_aggregates(spark.range(1, numPartitions=1).select(columns))


def meets_validity_threshold(counts: Mapping[str, int], min_valid_ratio: float) -> bool:
    """Return whether at least ``min_valid_ratio`` of the records are valid. Empty input passes."""
    return counts["valid_rows"] >= Fraction(str(min_valid_ratio)) * counts["rows"]


def metrics_from_aggregates(
    aggregates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the published metrics. For zero rows, the total is 0 and all other metrics are null.

    Rows with a null validity flag count as invalid, and null scores are excluded from the mean.
    """
    row_count = F.col("rows")
    valid_count = F.when(row_count > 0, F.col("valid_rows"))
    return aggregates.select(
        *group_cols,
        row_count.alias("total_registros"),
        valid_count.alias("registros_validos"),
        (row_count - valid_count).alias("registros_invalidos"),
        F.try_divide("points", "scored_rows").alias("avg_quality_score"),
        *[
            F.try_divide(rule, row_count).alias(rate)
            for rate, rule in PASS_RATES.items()
        ],
    )


def quality_metrics(report: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate a quality report into one row of metrics, or one row per group."""
    return metrics_from_aggregates(
        aggregate_quality_counts(report, group_cols), group_cols
    )


def with_run_time(metrics: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``dt_referencia``, the measurement timestamp."""
    return metrics.withColumn("dt_referencia", instant(run_time))


def metrics_by_layer(versions: DataFrame, as_of: date) -> DataFrame:
    """Compute one row of metrics each for bronze and silver, or no rows if ``versions`` is empty.

    Silver is projected to its rule results before deduplication to avoid shuffling text columns.
    """
    bronze = rename_phone(versions)
    cleaned = quality_report(nullify_malformed_phone(bronze), as_of)
    results = cleaned.select(
        KEY, *VERSION_ORDER, VERDICT_COLUMN, SCORE_COLUMN, *PASS_RATES.values()
    )
    reports = {
        "bronze": quality_report(bronze, as_of),
        "silver": latest_versions(results),
    }
    metrics = [
        quality_metrics(report).select(F.lit(name).alias("layer"), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, metrics).filter(F.col("total_registros") > 0)


def metrics_by_state(silver: DataFrame, cities: DataFrame, as_of: date) -> DataFrame:
    """Compute the main metrics per region and state. Unmatched cities form a single group."""
    report = with_region(quality_report(silver, as_of), cities, with_state=True)
    metric_cols = [
        "total_registros",
        "registros_validos",
        "avg_quality_score",
        "pct_com_contato",
    ]
    return quality_metrics(report, [REGION, STATE]).select(REGION, STATE, *metric_cols)


def rule_summary(customers: DataFrame, as_of: date) -> DataFrame:
    """Count each rule's passed, failed and null results, and the rows invalid only due to it."""
    rules = customer_rules(as_of)
    outcome_counts = count_per_key(
        apply_rules(customers, rules), [rule.name for rule in rules], "rows"
    )
    padding = outcome_counts.sparkSession.range(1).select(F.lit(0).alias("rows"))
    passed_count = score([F.col(rule.name).eqNullSafe(True) for rule in rules])
    results = [
        {
            "rule_name": F.lit(r.name),
            "dimension": F.lit(r.dimension),
            "result": F.col(r.name),
        }
        for r in rules
    ]
    result, row_count = F.col("result"), F.col("rows")
    is_only_failure = (F.col("passed") == len(rules) - 1) & ~result.eqNullSafe(True)
    # A zero-weight row ensures every rule appears in the output even if there are no customers.
    return (
        outcome_counts.unionByName(padding, allowMissingColumns=True)
        .select(row_count, passed_count.alias("passed"), explode_rows(results))
        .groupBy("rule_name", "dimension")
        .agg(
            sum_where(result, row_count).alias("num_passed"),
            sum_where(~result, row_count).alias("num_failed"),
            sum_where(result.isNull(), row_count).alias("num_unknown"),
            sum_where(is_only_failure, row_count).alias("num_only_problem"),
        )
    )


def trend_by_delivery(versions: DataFrame) -> DataFrame:
    """Compute silver's quality as of each delivery and the change from the previous delivery.

    No snapshots are built. While a row is in silver, its rule results can change only when a
    future birth date or version date is reached. Each row is therefore evaluated once per interval
    between those dates. Counts are aggregated by interval, and only the aggregates are exploded
    across the delivery dates they cover.
    """
    known_from = F.col("known_from")
    known_until = F.col("known_until")
    change_dates = [F.greatest(known_from, name) for name in (BIRTH_DATE, VERSION_DATE)]
    starts = [known_from, F.least(*change_dates), F.greatest(*change_dates)]
    ends = [*[F.least(bound, known_until) for bound in starts[1:]], known_until]
    start, end = F.col("start"), F.col("end")
    intervals = (
        silver_validity_periods(versions)
        .select(
            "*", explode_rows([{"start": s, "end": e} for s, e in zip(starts, ends)])
        )
        .filter(end.isNull() | (start < end))
    )
    delivery_counts = (
        aggregate_quality_counts(quality_report(intervals, start), ["start", "end"])
        .withColumn("day", F.explode(days_within(delivery_dates(versions), start, end)))
        .drop("start", "end")
    )
    valid_ratio = F.col("registros_validos") / F.col("total_registros")
    return metrics_from_aggregates(
        sum_by_key(delivery_counts, ["day"]), ["day"]
    ).select(
        partition_date_col(F.col("day")).alias(PROCESSING_DATE),
        "total_registros",
        "registros_validos",
        valid_ratio.alias("pct_validos"),
        (valid_ratio - F.lag(valid_ratio).over(Window.orderBy("day"))).alias(
            "pct_validos_change"
        ),
        "avg_quality_score",
    )


def with_failed_rules(customers: DataFrame, as_of: date) -> DataFrame:
    """Add ``failed_rules``, the names of the rules that a row does not pass."""
    return customers.withColumn(
        "failed_rules", failed_rule_names(customer_rules(as_of))
    )


def find_regressions(bronze: DataFrame, as_of: date) -> DataFrame:
    """Find the rules that each customer's latest version fails but the previous version passed."""
    rules = customer_rules(as_of)
    pass_flags = [rule.passed.alias(rule.name) for rule in rules]
    versions = filter_keyed(bronze).select(KEY, *VERSION_ORDER, *pass_flags).distinct()
    newest_first = [F.desc_nulls_last(name) for name in VERSION_ORDER]
    previous = F.lead(F.struct("*")).over(
        Window.partitionBy(KEY).orderBy(*newest_first)
    )
    latest_two = first_per_group(versions, [KEY], newest_first, 2, "age").withColumn(
        "before", previous
    )
    regressions = {
        rule.name: F.col("before")[rule.name] & ~F.col(rule.name) for rule in rules
    }
    return latest_two.filter(F.col("age") == 1).select(
        KEY,
        F.explode(true_condition_names(regressions)).alias("rule_name"),
        "seq",
        F.col("before.seq").alias("previous_seq"),
    )


def sample_by_score(
    silver: DataFrame, as_of: date, sample_size: int, seed: int
) -> DataFrame:
    """Draw a stratified sample of ``sample_size`` customers per quality score, with stratum sizes.

    Customers are selected by a seeded hash of their key, so the sample is deterministic across
    partitionings and task retries.
    """
    scored = silver.select(quality_score(as_of), KEY)
    hash_order = [F.xxhash64(F.lit(seed), KEY, F.col(KEY).isNull()), F.col(KEY)]
    sampled = first_per_group(
        scored, [SCORE_COLUMN], hash_order, sample_size, "sample_no"
    )
    stratum_sizes = count_per_key(scored, [SCORE_COLUMN], "stratum_size")
    return join_null_safe(sampled, stratum_sizes, [SCORE_COLUMN], "inner").select(
        SCORE_COLUMN, "sample_no", KEY, "stratum_size"
    )
