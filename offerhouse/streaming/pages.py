"""Ingest pages as they land, without waiting for their fetch run to be validated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerhouse.history.table import History, append_offers, get_stored_schema
from offerhouse.ingest.drift import raw_offers
from offerhouse.ingest.pages import (
    REJECTED_PAGES,
    in_departments,
    rejected_pages,
    validated_once,
)
from offerhouse.sources.landing import Landing
from offerhouse.sources.store import Transaction
from offerhouse.streaming.arrivals import stream_new_files
from offerhouse.streaming.sink import process_available_batches, has_checkpoint

# Most pages are a few kilobytes, and each commit costs several jobs and a file per date partition.
PAGES_PER_BATCH = 250_000
# Spark's file source holds all of a batch's file names in memory while planning it.
_PAGES_PER_FILE_SOURCE = 5000

_BY_FILE_SOURCE = "pages"
_BY_ARRIVALS = "arrivals"


def ingest_pages(
    landing: Landing, history: History, pages_per_batch: int = PAGES_PER_BATCH
) -> None:
    """Append offers from new valid pages of expected departments, and quarantine invalid pages.

    A backlog of any size is processed in full, in commits of at most ``pages_per_batch`` pages.

    Duplicate and late pages are all appended; staging deduplicates them. Load a history with either
    this stream or the batch loader, not both, since they track their progress independently.

    Pages are listed on the executors and tracked in a stored table. Spark's file source, which
    holds all file names in memory, is the fallback when the executors cannot list the directory
    or the history already has a file source checkpoint.
    """
    departments = landing.departments()

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with validated_once(in_departments(batch_df, departments)) as validated_df:
            append_offers(txn, raw_offers(validated_df, get_stored_schema(txn)))
            txn.append(REJECTED_PAGES, rejected_pages(validated_df).hint("rebalance"))

    if not landing.has_pages():
        return
    can_use_arrivals = landing.is_listed_by_tasks() or has_checkpoint(
        history, _BY_ARRIVALS
    )
    if can_use_arrivals and not has_checkpoint(history, _BY_FILE_SOURCE):
        files_df = stream_new_files(
            landing.page_files(), f"{history.root}/arrivals", pages_per_batch
        )
        process_available_batches(
            landing.pages_in(files_df), history, _BY_ARRIVALS, append_batch
        )
    else:
        pages_df = landing.page_stream(min(pages_per_batch, _PAGES_PER_FILE_SOURCE))
        process_available_batches(pages_df, history, _BY_FILE_SOURCE, append_batch)
