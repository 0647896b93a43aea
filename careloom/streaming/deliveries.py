"""Stream a raw table's incoming files and apply each micro-batch to a warehouse exactly once.

Health records can arrive months late and must all be processed, so these jobs never drop late data with a watermark.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careloom.runtime import materialize, scratch_space
from careloom.sources import files
from careloom.sources.schemas import RAW_SCHEMAS, to_ddl
from careloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamingFeed:
    """A streaming job's source folder, target warehouse and trigger settings.

    Without an `interval` such as "10 minutes", a run processes all available files and stops, which suits
    scheduled jobs. The next run, or a restart after a failure, resumes from the checkpoint in the target.
    """

    name: str
    source: str
    warehouse: Warehouse
    files_per_batch: int | None = None
    interval: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The job's Spark session."""
        return self.warehouse.spark

    def read(self, table: str) -> DataFrame:
        """Stream a raw table's existing and new Parquet files using its declared schema."""
        if not files.exists(self.spark, f"{self.source}/{table}.parquet"):
            raise FileNotFoundError(f"{self.source} has no {table}.parquet to stream.")
        reader = self.spark.readStream.schema(to_ddl(RAW_SCHEMAS[table]))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Moved files keep their old modification time, so Spark would otherwise treat them as already processed.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob pattern so that the path can be either a single file or a folder.
        return reader.parquet(f"{self.source}/{{{table}.parquet}}")

    def merge(
        self,
        stream_df: DataFrame,
        merge_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Run the stream, calling `merge_batch` to merge each micro-batch into the warehouse.

        Changes are committed together with the batch ID, so replayed batches are skipped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            progress = self.warehouse.notes.setdefault(
                f"{self.name}_stream", {"query": query_id, "batch": -1}
            )
            if progress["query"] != query_id:
                raise RuntimeError(
                    f"The checkpoint that {self.name} was written with is gone; use a new target."
                )
            with scratch_space(self.spark):
                # Even a skipped batch must be computed, to update the stream's state store.
                materialized_df = materialize(batch_df, reader=self.spark)
                if batch_id > progress["batch"]:
                    merge_batch(materialized_df)
                    progress["batch"] = batch_id
                    self.warehouse.commit()

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.warehouse.root}/checkpoints/{self.name}"
        writer.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        ).start().awaitTermination()
