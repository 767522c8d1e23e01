"""Upserts of new listings into a table holding the current version of each offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from offerhouse.functions.times import is_later
from offerhouse.models.staging import OFFER_ID, STAGED_COLUMNS, staged_offers
from offerhouse.operators.keyed import KeyedTable
from offerhouse.operators.reuse import materialize
from offerhouse.sources.store import TableStore

CURRENT_OFFERS = KeyedTable("current_offers", (OFFER_ID,))


def merge_current_offers(raw_offers: DataFrame, store: TableStore) -> DataFrame:
    """Upsert offers, replacing a stored row only if the incoming update time is strictly later.

    Nothing is deleted, and only changed rows are written. Returns the stored table with an
    ``action`` column giving this merge's outcome for each row: ``inserted``, ``updated`` or ``kept``.
    """
    batch = staged_offers(raw_offers.filter("id IS NOT NULL"))
    with store.update() as txn:
        if CURRENT_OFFERS.name in txn:
            batch = materialize(batch)
            stored_offers = CURRENT_OFFERS.read(
                txn, matching=batch.select(OFFER_ID)
            ).selectExpr(
                OFFER_ID, "updated_at AS stored_updated_at", "'updated' AS last_action"
            )
            is_newer = is_later(col("updated_at"), col("stored_updated_at"))
            changes = batch.join(stored_offers, OFFER_ID, "left").filter(
                isnull("last_action") | is_newer
            )
        else:
            changes = batch.withColumn("last_action", lit(None))
        upserts = changes.selectExpr(
            *STAGED_COLUMNS,
            "coalesce(last_action, 'inserted') AS last_action",
            f"{txn.commit_no}L AS merge_no",
        )
        CURRENT_OFFERS.upsert(txn, upserts)
    action_sql = f"if(merge_no = {txn.commit_no}, last_action, 'kept') AS action"
    return CURRENT_OFFERS.read(txn).selectExpr(action_sql, *STAGED_COLUMNS)
