"""Read input tables as streams and process all currently available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tagferry.runtime import files
from tagferry.runtime.scratch import new_scratch_path
from tagferry.runtime.session import default_settings
from tagferry.sources.inputs import Inputs, Source
from tagferry.sources.outputs import latest_version, publish
from tagferry.streaming.tables import BatchLog

# Process a backlog in several bounded micro-batches to limit reprocessing after a failure.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

# By default, Spark ignores new files that are more than a week older than the latest file seen.
_READ_OPTIONS = {"maxFileAge": "36500d"}

# Duplicates and join matches can arrive arbitrarily late, so state is never evicted. Keep it on
# executor disk instead of the heap, and checkpoint only the changelog after each micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob:
    """A streaming job's inputs and the directory for its checkpoint and output tables."""

    def __init__(self, spark: SparkSession, source: Source, output_dir: str | None):
        self.spark = spark
        self.inputs = Inputs.of(source)
        self.folder = output_dir or new_scratch_path(spark, "stream")
        self.log = BatchLog(spark, f"{self.folder}/tables")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as a stream, using its predefined schema or a subset of it.

        Directories are monitored for new files. Spark cannot stream a single file, such as a
        full-export backfill, so it is split into multiple files on first use.
        """
        df = self.inputs.read(self.spark, table, schema)
        inputs = self.inputs
        if files.is_file(self.spark, inputs.path(table)):
            inputs = Inputs(paths={table: self._split(df, table)})
        n_files = files.count_files(self.spark, inputs.path(table))
        max_files = min(n_files // MIN_BATCHES, MAX_FILES_PER_BATCH)
        reader = self.spark.readStream.options(
            **_READ_OPTIONS, maxFilesPerTrigger=max_files or 1
        )
        return inputs.load(reader, table, df.schema)

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Run a stream in update mode, calling `handler` with each micro-batch and its ID."""
        self._run(stream_df.writeStream.outputMode("update").foreachBatch(handler))

    def append_to_table(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append a stream to a Parquet table and return the full table."""
        path = f"{self.folder}/{name}"
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def _run(self, writer: DataStreamWriter) -> None:
        """Process all available data, checkpointing to the job's directory."""
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with default_settings(self.spark, STATE_SETTINGS):
            query = checkpointed_writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _split(self, df: DataFrame, table: str) -> str:
        landing_dir = f"{self.folder}/landing/{table}"
        version = latest_version(self.spark, landing_dir)
        if version is None:
            n_files = max(MIN_BATCHES, self.spark.sparkContext.defaultParallelism)
            with publish(self.spark, landing_dir) as version:
                version.write_table("files", df.repartition(n_files))
        return version.path("files")
