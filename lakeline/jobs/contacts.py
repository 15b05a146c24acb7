"""Additional customer contacts: the silver replica and the gold contact directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows
from lakeline.jobs.replication import Replica
from lakeline.operators.joins import split_by_keys
from lakeline.operators.totals import sum_by_key
from lakeline.plans.changes import is_live, last_changes
from lakeline.plans.gold import build_live_contact_directory
from lakeline.schema import CHANGE_ORDER, CONTACT_KEY, KEY
from lakeline.sources.bucketed import (
    BucketedTable,
    get_revisions,
    get_keys_written_since,
)
from lakeline.sources.catalog import quote_identifiers

CONTACTS = "num_contacts"

_DIRECTORY_KEY = [KEY, "tp_contato", "ds_contato"]


class ContactReplica(Replica):
    """Replica of the contacts table, with the number of live contacts per customer in ``counts``.

    Delete and reassignment events do not include the previous owner, so each batch is first joined
    to the replica. Every owner that gains or loses a contact gets a delta row in ``counts``.
    """

    def __init__(self, spark: SparkSession, path: str, customers: BucketedTable):
        super().__init__(spark, f"{path}/rows", CONTACT_KEY, customers)
        self.counts = BucketedTable(
            spark,
            f"{path}/counts",
            [KEY],
            lambda df: sum_by_key(df, [KEY]),
            buckets=customers,
        )

    def merge(self, changes: DataFrame, batch: int) -> None:
        """Merge the next batch into both tables. An interrupted batch must be retried."""
        if not self.has_batch(batch):
            staged = self.table.stage(last_changes(self.fitted(changes), CONTACT_KEY))
            # Merge counts first: deltas can only be recomputed until the replica commits the batch.
            self.counts.merge(self._handovers(self.table.read_draft(staged)), batch)
            self.table.merge_combined(staged, batch)

    def _handovers(self, incoming_df: DataFrame) -> DataFrame:
        """Emit -1 for the old owner and +1 for the new one per change newer than the stored row."""
        state = F.struct(
            F.struct(*CHANGE_ORDER).alias("position"),
            F.when(is_live(), F.col(KEY)).alias("owner"),
        )
        stored = (
            self.table.of_keys(incoming_df)
            if self.table.exists()
            else incoming_df.limit(0)
        )
        old_state_df = stored.select(CONTACT_KEY, state.alias("old"))
        count_deltas = [
            {KEY: F.col(f"{side}.owner"), CONTACTS: F.lit(delta).cast("bigint")}
            for side, delta in (("old", -1), ("new", 1))
        ]
        return (
            incoming_df.select(CONTACT_KEY, state.alias("new"))
            .join(old_state_df, CONTACT_KEY, "left")
            .filter(
                F.col("old").isNull() | (F.col("new.position") > F.col("old.position"))
            )
            .select(explode_rows(count_deltas))
            .filter(F.col(KEY).isNotNull())
        )


class ContactDirectory(BucketedTable):
    """One row per valid phone number or email of a live customer, stored as additive deltas.

    Entries are recomputed for customers that changed in silver, and only the delta against the
    stored entries is written. The table is bucketed by the full entry key, so a customer with many
    contacts is spread across all buckets, avoiding skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customers: Replica,
        contacts: ContactReplica,
    ):
        super().__init__(
            spark,
            path,
            _DIRECTORY_KEY,
            _sum_entry_deltas,
            _build_directory_sql,
            buckets=customers.table,
        )
        self.customers = customers
        self.contacts = contacts

    def update(self) -> None:
        """Apply silver changes since the last update. No-op until the contacts table exists."""
        sources = {"customers": self.customers.table, "owners": self.contacts.counts}
        revisions = get_revisions(sources)
        if not self.contacts.table.exists() or revisions == self.note.get("reached"):
            return
        customers, contacts = self.customers.read(), self.contacts.read()
        if not self.exists():
            return self.replace(self._directory(customers, contacts), reached=revisions)

        # The key filter has false positives, but they are the same customers in every table.
        changed_keys = get_keys_written_since(sources, self.note["reached"], KEY)
        customers, contacts, stored = (
            split_by_keys(df, changed_keys, [KEY])[0]
            for df in (customers, contacts, self.stored())
        )
        retractions = stored.withColumns(
            {name: -F.col(name) for name in ("principal", CONTACTS)}
        )
        self.merge(
            self._directory(customers, contacts).unionByName(retractions),
            reached=revisions,
        )

    def _directory(self, customers: DataFrame, contacts: DataFrame) -> DataFrame:
        entries = build_live_contact_directory(
            customers, contacts, self.contacts.table.stored()
        )
        principal = F.col("is_principal").cast("bigint").alias("principal")
        return entries.select(*_DIRECTORY_KEY, principal, CONTACTS)


def _sum_entry_deltas(entries: DataFrame) -> DataFrame:
    return sum_by_key(entries, _DIRECTORY_KEY).filter(
        (F.col("principal") != 0) | (F.col(CONTACTS) != 0)
    )


def _build_directory_sql(stored: str, _: Sequence[str]) -> str:
    return (
        f"SELECT {quote_identifiers(_DIRECTORY_KEY)}, principal > 0 AS is_principal, held AS {CONTACTS} "
        f"FROM (SELECT {quote_identifiers(_DIRECTORY_KEY)}, sum(principal) AS principal, sum({CONTACTS}) AS held "
        f"FROM {stored} GROUP BY {quote_identifiers(_DIRECTORY_KEY)}) WHERE principal + held > 0"
    )
