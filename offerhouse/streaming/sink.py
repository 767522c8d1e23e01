"""An exactly-once streaming sink for a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from offerhouse.session import set_conf_default
from offerhouse.sources.files import HadoopPath
from offerhouse.sources.store import Transaction, TableStore

# Keep state on disk rather than on the heap, and upload only the changelog after each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_checkpoint_dir(store: TableStore, stream_name: str) -> str:
    return f"{store.root}/_streams/{stream_name}"


def has_checkpoint(store: TableStore, stream_name: str) -> bool:
    """Return whether the store has a checkpoint directory for the named stream."""
    return HadoopPath(store.spark, _get_checkpoint_dir(store, stream_name)).exists()


def process_available_batches(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Run ``write_batch`` in one transaction per available micro-batch, blocking until done.

    The checkpoint is kept in the store's directory under ``stream_name``. Each commit records its
    batch id, so a batch that Spark replays after a crash is not written twice.
    """
    last_batch_key = f"last_batch_of_{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.snapshot().notes.get(last_batch_key, -1) >= batch_id:
            # Evaluate the replayed batch anyway, or a stateful query would lack this state version.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.update() as txn:
            write_batch(txn, batch_df)
            txn.notes[last_batch_key] = batch_id

    for key, value in _STATE_STORE_SETTINGS.items():
        set_conf_default(stream_df.sparkSession, key, value)
    (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", _get_checkpoint_dir(store, stream_name))
        .trigger(availableNow=True)
        .foreachBatch(commit_batch)
        .start()
        .awaitTermination()
    )
    if last_batch_key not in store.snapshot().notes:
        # No data has arrived yet. Create empty tables so readers don't fail on missing ones.
        with store.update() as txn:
            write_batch(txn, store.spark.createDataFrame([], stream_df.schema))
            txn.notes[last_batch_key] = -1
