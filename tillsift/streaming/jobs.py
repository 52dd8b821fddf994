"""Shared directory layout, triggers and exactly-once sinks for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsift.sources.stored import LoadId, StoredTable

BatchHandler = Callable[[DataFrame, LoadId], None]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that store checkpoints and output under `root` and resume from there.

    With a trigger interval in `every`, such as `"1 minute"`, the job runs until stopped. Otherwise, it
    processes the available data and terminates.
    """

    def __init__(
        self, spark: SparkSession, root: str, every: str | None = None
    ) -> None:
        self._spark = spark
        self._root = root
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @abstractmethod
    def start(self, *feeds: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries without blocking."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def run(self, *feeds: DataFrame) -> None:
        """Start the job and block until it terminates. If one query fails, the others are stopped too."""
        queries = self.start(*feeds)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append to the Parquet directory `name` using Spark's exactly-once file sink."""
        return self._launch(
            df.writeStream.format("parquet").option("path", f"{self._root}/{name}"),
            name,
        )

    def _store(
        self, updates: DataFrame, table: StoredTable, name: str
    ) -> StreamingQuery:
        """Write each batch's updated rows from a streaming aggregation to a table exactly once."""

        def write_batch(batch: DataFrame, load_id: LoadId) -> None:
            if table.holds(load_id):
                # A replayed batch must still be evaluated to update the aggregation state.
                batch.write.format("noop").mode("append").save()
            else:
                table.add(batch, load_id)

        return self._each_batch(updates, write_batch, name)

    def _each_batch(
        self, df: DataFrame, handler: BatchHandler, name: str
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch. A replayed batch keeps its original `LoadId`."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch, LoadId(name, batch_id))

        return self._launch(
            df.writeStream.outputMode("update").foreachBatch(process_batch), name
        )

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self._root}/checkpoints/{name}"
        )
        with _default_to_rocksdb(self._spark):
            return checkpointed_writer.trigger(**self._trigger).start()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Temporarily set RocksDB defaults for a query to copy at startup. Existing session settings take precedence."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
