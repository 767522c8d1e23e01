"""Track fetch run progress from a stream of department reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from offerhouse.ingest.pages import in_departments
from offerhouse.operators.keyed import KeyedTable
from offerhouse.sources.schemas import DEPARTMENT_COLUMN
from offerhouse.sources.store import TableStore
from offerhouse.streaming.sink import process_available_batches


class RunProgress(TableStore):
    """Each run's ``run_state``: ``failed`` after any failure, otherwise ``waiting`` until every
    expected department has reported, then ``complete``."""

    _table = KeyedTable("run_progress", ("run_id",))

    def follow(self, reports_df: DataFrame, departments_df: DataFrame) -> None:
        """Upsert run progress. Departments are kept in sets, so duplicates don't grow the state."""
        run_state = (
            when(col("n_failed") > 0, "failed")
            .when(col("n_reported") >= departments_df.distinct().count(), "complete")
            .otherwise("waiting")
        )
        failed_department = f"if(ok, NULL, {DEPARTMENT_COLUMN})"
        progress_df = (
            in_departments(reports_df, departments_df)
            .groupBy("run_id")
            .agg(
                expr(f"bigint(size(collect_set({DEPARTMENT_COLUMN}))) AS n_reported"),
                expr(f"bigint(size(collect_set({failed_department}))) AS n_failed"),
                F.min("finished_at").alias("first_report_at"),
                F.max("finished_at").alias("last_report_at"),
            )
            .withColumn("run_state", run_state)
        )
        process_available_batches(
            progress_df,
            self,
            self._table.name,
            self._table.upsert,
            output_mode="update",
        )

    def current(self) -> DataFrame:
        return self._table.read(self.snapshot())
