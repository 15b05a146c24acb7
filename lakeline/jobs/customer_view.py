"""Incrementally maintain the gold customer table and its aggregates from silver changes.

Silver tables report which keys were written. Those customers are recomputed and compared with their
gold rows, and the changed rows are stored as one run along with their previous metric inputs. The
change feed, aggregates and quality counts are all updated from that run alone.

When the run date or city list changes, the run also includes customers whose age, score or region
is affected.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows, is_distinct_from, finite
from lakeline.jobs.contacts import CONTACTS
from lakeline.operators.ranking import latest_per_key
from lakeline.operators.totals import sum_by_key, to_mantissa_exponent
from lakeline.plans.analytics import AGE, MEAN_AGE, UPDATE_COUNT
from lakeline.plans.changes import is_live
from lakeline.plans.gold import CUSTOMER_COUNT, enrich_customers
from lakeline.plans.quality import quality_count_terms
from lakeline.schema import (
    CHANGE_ORDER,
    DELETE,
    INCOME,
    INSERT,
    KEY,
    PERSON_TYPE,
    PHONE,
    REGION,
    SOURCE_CUSTOMER,
    SOURCE_PHONE,
    UPDATE,
)
from lakeline.session import materialize
from lakeline.sources.bucketed import (
    BucketedTable,
    latest_rows_view,
    get_revisions,
    get_keys_written_since,
)
from lakeline.sources.catalog import quote_identifiers
from lakeline.sources.folders import Folder
from lakeline.sources.versioned import create_empty_df

RUN, NET_OP, BEFORE = "run_no", "net_op", "before"

# Customer record columns tracked by the change feed, followed by derived activity columns.
RECORD_COLUMNS = [
    PHONE if name == SOURCE_PHONE else name for name in SOURCE_CUSTOMER.names
]
RECORD_COLUMNS.append("last_change_id")
ACTIVITY_COLUMNS = [UPDATE_COUNT, "first_update", "last_update", CONTACTS]

# Customer columns required to compute the aggregates.
AGGREGATE_INPUT_COLUMNS = [REGION, PERSON_TYPE, AGE, INCOME]


class CustomerView(BucketedTable):
    """Gold table of live customers with region, age, quality score, history and contact count.

    ``customers``, ``history`` and ``contacts`` are silver tables, co-bucketed by customer key.
    The first update builds the table as run 0. Each later update that finds new silver writes, or a
    different date or city list, creates a new run and adds a feed partition under ``feed_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed_path: str,
        customers: BucketedTable,
        history: BucketedTable,
        contacts: BucketedTable,
    ):
        super().__init__(
            spark,
            path,
            [KEY],
            _get_latest_run_records,
            _build_live_customers_sql,
            buckets=customers,
        )
        self.feed_folder = Folder(spark, feed_path)
        self.sources = {
            "customers": customers,
            "history": history,
            "contacts": contacts,
        }

    def update(self, cities: DataFrame, as_of: date, cities_digest: str) -> None:
        """Sync the table and its change feed with silver. Writes nothing if already up to date.

        When ``cities_digest`` (a digest of ``cities``) or ``as_of`` changes, the affected rows are
        restated. Restatements leave customer records unchanged, so they do not appear in the feed.
        """
        self._complete_feed()
        run_params = {"as_of": as_of.isoformat(), "listed": cities_digest}
        revisions = get_revisions(self.sources)
        if not self.exists():
            self._build(cities, as_of, basis=run_params, reached=revisions)
        elif (run_params, revisions) != (self.note["basis"], self.note["reached"]):
            changed_df = self.changed_customers(
                cities, as_of, restate=run_params != self.note["basis"]
            )
            self._advance(changed_df, as_of, basis=run_params, reached=revisions)
            self._complete_feed()

    def stated_on(self) -> date:
        """Return the as-of date used to compute the stored ages and scores."""
        return date.fromisoformat(self.note["basis"]["as_of"])

    def quality_counts(self) -> Mapping[str, int]:
        """Return the quality rule counts summed over all live customers."""
        return self.note["quality"]

    def feed(self) -> DataFrame:
        """Return the change feed: the post-image of each changed customer record per ``run_no``.

        ``net_op`` is ``I`` if the customer was not live before, ``U`` if it has a new last change,
        and ``D`` if it is no longer live (all values but ``last_change_id`` are then null). The feed
        is plain Parquet and runs are appended atomically, so it can be read as a stream. It also
        includes runs that were interrupted or withheld before publication.
        """
        schema = self.stored().drop(BEFORE).schema
        return self.spark.read.schema(schema).parquet(self.feed_folder.path)

    def published_run(self) -> int:
        """Return the run number currently visible to readers."""
        return self.published().note.get("run", 0)

    def published_feed(self, after_run: int = 0, net: bool = False) -> DataFrame:
        """Return the :meth:`feed` rows after ``after_run``, up to and including the published run.

        With ``net``, changes collapse to one row per customer, omitting customers that were inserted
        and then deleted. Every row then carries the published run number as the consumer's next
        checkpoint. Only these runs' partitions are listed and read; a missing one raises an error.
        """
        schema = self.stored().drop(BEFORE).schema
        end_run = self.published_run()
        if after_run >= end_run:
            return create_empty_df(self.spark, schema)
        folders = (
            self.feed_folder / f"{RUN}={run + 1}" for run in range(after_run, end_run)
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", self.feed_folder.path
        )
        feed_df = reader.parquet(*(folder.path for folder in folders))
        return (
            _compute_net_changes(feed_df).withColumn(RUN, F.lit(end_run))
            if net
            else feed_df
        ).select(schema.names)

    def last_run(self) -> DataFrame:
        """Return the rows written by the last run, even if compacted together with older rows."""
        return self.newest_batch().filter(F.col(RUN) == self.note["run"])

    def swaps_since(self, revision: int | None) -> DataFrame | None:
        """Return ``AGGREGATE_INPUT_COLUMNS`` added (``sign`` 1) or retracted (-1) since ``revision``.

        Deltas are only available for the last run. Returns None for any other ``revision``.
        """
        if revision is None or revision != self.note["previous"]:
            return None
        pre_image = F.struct(
            *(F.col(BEFORE)[name].alias(name) for name in AGGREGATE_INPUT_COLUMNS)
        )
        deltas = [
            {"row": F.when(F.col(BEFORE).isNotNull(), pre_image), "sign": F.lit(-1)},
            {
                "row": F.when(_is_not_deleted(), F.struct(*AGGREGATE_INPUT_COLUMNS)),
                "sign": F.lit(1),
            },
        ]
        deltas_df = self.last_run().select(explode_rows(deltas))
        return deltas_df.filter(F.col("row").isNotNull()).select("row.*", "sign")

    def outdated_keys(self, cities: DataFrame, as_of: date) -> DataFrame:
        """Return the keys whose rows would change under ``cities`` and ``as_of``, in one gold scan."""
        current_df = self.read().withColumn(BEFORE, _aggregate_inputs(self.stated_on()))
        recomputed_df = _enrich_customers(current_df, cities, as_of, BEFORE)
        return recomputed_df.filter(
            is_distinct_from(_aggregate_inputs(as_of), F.col(BEFORE))
        ).select(KEY)

    def changed_customers(
        self, cities: DataFrame, as_of: date, restate: bool = False
    ) -> DataFrame:
        """Return the rows the next run would write, without shuffling stored rows.

        Candidates are the keys newly written to silver, plus :meth:`outdated_keys` with ``restate``.
        """
        candidate_keys = get_keys_written_since(self.sources, self.note["reached"], KEY)
        if restate:
            candidate_keys = materialize(
                candidate_keys.union(self.outdated_keys(cities, as_of))
            )
        before_df = (
            self.of_keys(candidate_keys)
            .filter(_is_not_deleted())
            .select(
                KEY,
                F.struct(*RECORD_COLUMNS, *ACTIVITY_COLUMNS).alias("old"),
                _aggregate_inputs(self.stated_on()).alias(BEFORE),
            )
        )
        with_activity_df = self._with_counts(
            self._records(candidate_keys, before_df), candidate_keys
        )
        after_df = _enrich_customers(
            with_activity_df, cities, as_of, "is_live", "old", BEFORE
        )

        def any_column_changed(names: Sequence[str]) -> Column:
            return reduce(
                or_,
                (is_distinct_from(F.col(name), F.col("old")[name]) for name in names),
            )

        was_live = F.col("old").isNotNull()
        is_now_live = F.col("is_live")
        net_op = (
            F.when(~was_live, INSERT)
            .when(~is_now_live, DELETE)
            .when(any_column_changed(RECORD_COLUMNS), UPDATE)
        )
        output_columns = [
            (
                name
                if name in (KEY, "last_change_id")
                else F.when(is_now_live, F.col(name)).alias(name)
            )
            for name in after_df.drop("is_live", "old", BEFORE).columns
        ]
        is_changed = any_column_changed(
            RECORD_COLUMNS + ACTIVITY_COLUMNS
        ) | is_distinct_from(_aggregate_inputs(as_of), F.col(BEFORE))
        return after_df.filter(
            (was_live != is_now_live) | (is_now_live & is_changed)
        ).select(
            *output_columns,
            F.lit(self.note["run"] + 1).alias(RUN),
            net_op.alias(NET_OP),
            BEFORE,
        )

    def _records(self, keys: DataFrame, before_df: DataFrame) -> DataFrame:
        """Return the silver record and ``is_live`` for each of ``keys``, joined to ``before_df``.

        Gold already holds every live record written to silver before the last run, so older silver
        files are only scanned to identify the latest change. Their payload columns are not read.
        """
        customers = self.sources["customers"]
        change_position = F.struct(*CHANGE_ORDER)
        latest_df = customers.of_keys(keys).select(
            KEY, change_position.alias("last"), is_live().alias("is_live")
        )
        increment_df = _with_last_change_id(
            customers.combined_since(self.note["reached"]["customers"])
        )
        new_df = increment_df.select(
            KEY,
            F.struct(*RECORD_COLUMNS).alias("new"),
            change_position.alias("position"),
        )
        is_new = F.col("position") == F.col("last")
        value_columns = [
            F.when(is_new, F.col("new")[name])
            .otherwise(F.col("old")[name].cast(increment_df.schema[name].dataType))
            .alias(name)
            for name in RECORD_COLUMNS
            if name not in (KEY, "last_change_id")
        ]
        joined_df = latest_df.join(new_df, KEY, "left").join(before_df, KEY, "left")
        last_change_id = F.col("last.change_id").alias("last_change_id")
        return joined_df.select(
            KEY, *value_columns, last_change_id, "is_live", "old", BEFORE
        )

    def _with_counts(
        self, records: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Join silver's ``ACTIVITY_COLUMNS`` to ``records``, for all customers or only ``keys``."""

        def read_counts(table: BucketedTable) -> DataFrame:
            return table.combined() if keys is None else table.of_keys(keys)

        joined_df = records.join(read_counts(self.sources["history"]), KEY, "left")
        if not self.sources["contacts"].exists():
            return joined_df.withColumn(CONTACTS, F.lit(0).cast("bigint"))
        return joined_df.join(
            read_counts(self.sources["contacts"]), KEY, "left"
        ).fillna({CONTACTS: 0})

    def _build(self, cities: DataFrame, as_of: date, **metadata: object) -> None:
        self.feed_folder.create()
        records = _with_last_change_id(self.sources["customers"].combined()).filter(
            is_live()
        )
        enriched_df = _enrich_customers(
            self._with_counts(records.select(RECORD_COLUMNS)), cities, as_of
        )
        run_columns = {RUN: F.lit(0), NET_OP: F.lit(None).cast("string")}
        staged = self.stage(
            enriched_df.withColumns(run_columns), quality_count_terms(as_of)
        )
        self.replace(staged, quality=staged.totals, run=0, previous=None, **metadata)

    def _advance(self, changed_df: DataFrame, as_of: date, **metadata: object) -> None:
        quality_deltas = {
            name: F.when(_is_not_deleted(), term).otherwise(0)
            - F.coalesce(F.col(BEFORE)[name], F.lit(0))
            for name, term in quality_count_terms(as_of).items()
        }
        staged = self.stage(changed_df, quality_deltas)
        quality = {
            name: count + staged.totals[name]
            for name, count in self.note["quality"].items()
        }
        next_run = self.note["run"] + 1
        previous_revision = self.revision()
        self.merge_combined(
            staged,
            quality=quality,
            run=next_run,
            previous=previous_revision,
            **metadata,
        )

    def _complete_feed(self) -> None:
        """Write the last run to the change feed if it is missing."""
        target = self.feed_folder / f"{RUN}={self.note.get('run')}"
        if self.note.get("previous") is not None and not target.exists():
            changed_df = (
                self.last_run().filter(F.col(NET_OP).isNotNull()).drop(RUN, BEFORE)
            )
            staging_dir = self.feed_folder.hidden_draft()
            changed_df.write.parquet(staging_dir.path)
            staging_dir.rename_to(target)


class RunningAggregates(BucketedTable):
    """Customer count, mean age and mean income per region and person type, stored as exact sums."""

    def __init__(self, spark: SparkSession, path: str, customers: CustomerView):
        super().__init__(spark, path, view=_build_means_sql)
        self.customers = customers

    def update(self) -> None:
        """Apply the last customer run incrementally, or fully recompute if a run was missed."""
        processed_revision = self.note.get("reached")
        revision = self.customers.revision()
        if processed_revision == revision:
            return
        if (deltas_df := self.customers.swaps_since(processed_revision)) is None:
            contributions_df = _compute_aggregate_deltas(
                self.customers.read().withColumn("sign", F.lit(1))
            )
        else:
            contributions_df = _compute_aggregate_deltas(deltas_df).unionByName(
                self.stored()
            )
        sums_df = sum_by_key(contributions_df, [REGION, PERSON_TYPE, "scale"]).filter(
            F.col("customers") > 0
        )
        self.replace(sums_df, reached=revision)


def _with_last_change_id(changes: DataFrame) -> DataFrame:
    return changes.withColumn("last_change_id", F.col("change_id"))


def _enrich_customers(
    customers: DataFrame, cities: DataFrame, as_of: date, *extra_columns: str
) -> DataFrame:
    enriched_df = enrich_customers(
        customers.select(*RECORD_COLUMNS, *ACTIVITY_COLUMNS, *extra_columns),
        cities,
        as_of,
    )
    return enriched_df.select(
        *enriched_df.drop(*ACTIVITY_COLUMNS).columns, *ACTIVITY_COLUMNS
    )


def _aggregate_inputs(as_of: date) -> Column:
    """Return a struct of a row's aggregate and quality inputs, including region, age and score."""
    return F.struct(
        *AGGREGATE_INPUT_COLUMNS,
        *(term.alias(name) for name, term in quality_count_terms(as_of).items()),
    )


def _is_not_deleted() -> Column:
    return is_distinct_from(F.col(NET_OP), F.lit(DELETE))


def _compute_net_changes(feed: DataFrame) -> DataFrame:
    """Collapse the feed to each customer's latest row, labeled with its net operation."""
    customers = feed.groupBy(KEY).agg(
        (F.min_by(NET_OP, RUN) != INSERT).alias("was"),
        F.max_by(F.struct(*feed.drop(KEY).columns), RUN).alias("last"),
    )
    net_op = (
        F.when(~F.col("was"), INSERT).when(_is_not_deleted(), UPDATE).otherwise(DELETE)
    )
    latest_df = customers.select(KEY, "was", "last.*").filter(
        F.col("was") | _is_not_deleted()
    )
    return latest_df.withColumn(NET_OP, net_op)


def _get_latest_run_records(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, [KEY], [RUN])


def _build_live_customers_sql(stored: str, columns: Sequence[str]) -> str:
    select_list = quote_identifiers(
        name for name in columns if name not in (RUN, NET_OP, BEFORE)
    )
    latest_sql = latest_rows_view([KEY], [RUN])(stored, columns)
    return f"SELECT {select_list} FROM ({latest_sql}) WHERE {NET_OP} IS DISTINCT FROM '{DELETE}'"


def _compute_aggregate_deltas(signed_df: DataFrame) -> DataFrame:
    """Return each customer's contribution to its group's sums, negated when ``sign`` is -1."""
    sign = F.col("sign").cast("bigint")
    income = finite(F.col(INCOME))
    mantissa, exponent = to_mantissa_exponent(income * sign)
    return signed_df.select(
        REGION,
        PERSON_TYPE,
        exponent.alias("scale"),
        sign.alias("customers"),
        F.when(F.col(AGE).isNotNull(), sign).alias("ages"),
        (F.col(AGE) * sign).alias("years"),
        F.when(income.isNotNull(), sign).alias("incomes"),
        mantissa.alias("units"),
    )


def _build_means_sql(stored: str, _: Sequence[str]) -> str:
    return (
        f"SELECT {REGION}, {PERSON_TYPE}, sum(customers) AS {CUSTOMER_COUNT}, "
        f"try_divide(sum(years), sum(ages)) AS {MEAN_AGE}, "
        "try_divide(sum(double(units) * pow(2D, scale)), sum(incomes)) AS renda_media "
        f"FROM {stored} GROUP BY {REGION}, {PERSON_TYPE}"
    )
