"""Tables maintained from a stream of raw offers, which may be late, duplicated or out of order.

There is no watermark, so late rows are never dropped. Each batch is pre-aggregated to one row per
id before the shuffle, and only the affected offers are written. All state lives in the stored
tables, so executors are stateless between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct, to_date

from offerhouse.models.metric import METRIC_GRAIN
from offerhouse.models.staging import (
    OFFER_ID,
    VERSION_RANK,
    deduplicate_versions,
    with_version_rank,
    join_location,
)
from offerhouse.operators.keyed import KeyedTable, RunningTally
from offerhouse.operators.reuse import materialize
from offerhouse.sources.store import Transaction, TableStore
from offerhouse.streaming.sink import process_available_batches

LIVE_FIELDS = (
    "job_title",
    "contract_type_code",
    "workplace_postal_code",
    "salary_label",
    "is_hard_to_fill",
    "created_at",
    "updated_at",
)


def _get_latest_with_load_count(versions_df: DataFrame) -> DataFrame:
    """Return each offer's highest-ranked version, with ``n_loads`` summed over all its rows."""
    latest = max_by(struct(*LIVE_FIELDS, VERSION_RANK), VERSION_RANK).alias("latest")
    offers_df = versions_df.groupBy(OFFER_ID).agg(
        latest, F.sum("n_loads").alias("n_loads")
    )
    return offers_df.select(OFFER_ID, "latest.*", "n_loads")


class LiveOffers(TableStore):
    """The latest version of each offer, with the number of rows ingested for it in ``n_loads``."""

    _table = KeyedTable("live_versions", (OFFER_ID,))

    def follow(self, raw_df: DataFrame) -> None:
        def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
            offers_df = _get_latest_with_load_count(
                batch_df.withColumn("n_loads", lit(1))
            )
            if self._table.name in txn:
                offers_df = materialize(offers_df)
                existing_df = self._table.read(txn, matching=offers_df.select(OFFER_ID))
                offers_df = _get_latest_with_load_count(
                    offers_df.unionByName(existing_df)
                )
            self._table.upsert(txn, offers_df)

        versions_df = with_version_rank(raw_df.filter("id IS NOT NULL"), *LIVE_FIELDS)
        process_available_batches(versions_df, self, self._table.name, upsert_batch)

    def current(self) -> DataFrame:
        return self._table.read(self.snapshot()).drop(VERSION_RANK)


class LiveRegionCounts(TableStore):
    """Offer counts by creation date and region. If either changes, the old count is decremented."""

    _tally = RunningTally("region_counts", OFFER_ID, VERSION_RANK, METRIC_GRAIN)

    def follow(self, raw_df: DataFrame, postal_df: DataFrame) -> None:
        def update_counts(txn: Transaction, batch_df: DataFrame) -> None:
            enriched_df = join_location(deduplicate_versions(batch_df), postal_df)
            self._tally.apply(
                txn, enriched_df.withColumn("offer_date", to_date("created_at"))
            )

        valid_df = raw_df.filter("id IS NOT NULL")
        versions_df = with_version_rank(valid_df, "created_at", "workplace_postal_code")
        process_available_batches(versions_df, self, self._tally.name, update_counts)

    def current(self) -> DataFrame:
        return self.read(self._tally.name).dropna().withColumnRenamed("n", "n_offers")
