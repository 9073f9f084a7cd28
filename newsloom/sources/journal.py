"""An append-only journal table that tracks which pipeline stages have completed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.times import fetch_timestamp
from newsloom.jvm import has_data
from newsloom.operators.shaping import create_single_row_df

DONE, FAILED = "done", "failed"
_ENTRY_SCHEMA = "run_id string, stage_no int, stage string, state string, rows_in bigint, rows_out bigint"


@dataclass(frozen=True)
class RunJournal:
    """Reads and writes the entries for ``run_id`` in the journal at ``path``."""

    spark: SparkSession
    path: str
    run_id: str

    def record(self, stage_no: int, stage: str, state: str, **row_counts: int) -> None:
        """Atomically append an entry, with optional ``rows_in`` and ``rows_out`` counts."""
        entry = {
            "run_id": self.run_id,
            "stage_no": stage_no,
            "stage": stage,
            "state": state,
            **row_counts,
        }
        entry_df = create_single_row_df(self.spark, entry, _ENTRY_SCHEMA).withColumn(
            "recorded_at", fetch_timestamp()
        )
        entry_df.write.mode("append").parquet(self.path)

    def finished(self) -> DataFrame:
        """Return ``(stage_no, stage, rows_in, rows_out)`` for each completed stage of this run."""
        has_entries = has_data(self.spark, self.path)
        entries = self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *([self.path] if has_entries else [])
        )
        completed = entries.filter(
            (F.col("run_id") == self.run_id) & (F.col("state") == DONE)
        )
        return completed.select("stage_no", "stage", "rows_in", "rows_out")
