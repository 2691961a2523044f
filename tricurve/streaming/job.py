"""Base class for streaming jobs, handling the query lifecycle and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tricurve.runtime import cores
from tricurve.sources.stored_table import StoredTable

# Store state in RocksDB. Each batch uploads only its changelog and skips the extra lookups needed to track row counts.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_CHANGELOG_CHECKPOINTING_KEY = (
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled"
)
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _CHANGELOG_CHECKPOINTING_KEY: "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings while a query starts, then restore them. The query keeps its own copy."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and tables under one ``folder``.

    Each batch is merged into the ``sink`` table, and downstream tables are derived from that merge's output. On restart,
    Spark replays the unfinished batch with the same ID. Tables skip commits whose name is already recorded, so the
    replay is idempotent and only completes the missing writes.
    """

    output_mode = "update"
    sink: StoredTable

    # A restart replays the changelog row by row, so jobs with large state write snapshots instead in availableNow runs.
    large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame of rows that are new or updated in each batch."""

    def for_sink(self, batch_name: str, changes: DataFrame) -> DataFrame:
        """Transform a batch's changes into the rows to merge into the sink."""
        return changes

    def follow_up(self, batch_name: str) -> None:
        """Update downstream tables after the batch is committed to the sink."""

    def read(self) -> DataFrame:
        """Read the job's current result."""
        return self.sink.read()

    def table(
        self, name: str, schema: str, key: Sequence[str] = (), replacing: bool = True
    ) -> StoredTable:
        """Return the named table under the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key, replacing)

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job, with a ``trigger`` such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to one per core and cannot be changed after the first start.
        """
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        partition_conf = {
            "spark.sql.shuffle.partitions": str(state_partitions or cores(self.spark))
        }
        checkpoint_conf = (
            {_CHANGELOG_CHECKPOINTING_KEY: "false"}
            if self.large_state and trigger.get("availableNow")
            else {}
        )
        with _temporary_conf(
            self.spark, _STATE_STORE_CONF | partition_conf | checkpoint_conf
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if self.sink.has(batch_name):
            # Spark commits the state of a replayed batch only if its rows are consumed.
            changes.write.format("noop").mode("append").save()
        else:
            self.sink.merge(batch_name, self.for_sink(batch_name, changes))
        self.follow_up(batch_name)
