"""Running Structured Streaming jobs to completion over what their sources hold.

Every streaming job here writes through a checkpoint folder, so a stopped job restarts from
its last committed micro-batch: sources resume at the committed offsets, operator state is
restored from the state store, and file sinks skip batches they already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider of its own.

    The default provider holds every key in executor memory; de-duplication and per-key
    membership state grow with the log, so they belong on disk-backed state.
    """
    current = spark.conf.get(_STATE_PROVIDER, _IN_MEMORY)
    if current == _IN_MEMORY:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything the sources hold now, in as many micro-batches as they need, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path is not None else query.start()
    handle.awaitTermination()


class BatchTable:
    """A Parquet table below ``out`` to which every micro-batch adds its own folder.

    A retried micro-batch reads only the folders of those before it and overwrites its own, so
    trying again changes nothing.
    """

    def __init__(self, out: str, name: str, schema: str) -> None:
        self.path = f"{out.rstrip('/')}/{name}"
        self.schema = schema
        self.columns = [column.split()[0] for column in schema.split(", ")]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        # A row group is read by one task. Where long rows follow short ones, its size must be looked
        # at often, or it grows far beyond the usual.
        writer = rows.select(*self.columns).write.option("parquet.page.size.row.check.max", 100)
        writer.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, with the ``batch_id`` that wrote them."""
        return spark.read.schema(f"{self.schema}, batch_id long").parquet(self.path)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows written by micro-batches before ``batch_id``."""
        if batch_id == 0:
            return _no_rows(spark, f"{self.schema}, batch_id long")
        return self.read(spark).where(F.col("batch_id") < batch_id)

    def at(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows written by one micro-batch; none before the first."""
        if batch_id < 0:
            return _no_rows(spark, self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def last(self, spark: SparkSession) -> DataFrame:
        """Rows written by the last micro-batch."""
        return self.at(spark, self.read(spark).agg(F.max("batch_id")).first()[0])


def _no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table that the optimiser knows to be empty, so that joins with it cost nothing."""
    columns = [column.split() for column in schema.split(", ")]
    nulls = [F.lit(None).cast(kind).alias(name) for name, kind in columns]
    return spark.range(0).select(*nulls).where(F.lit(False))


def newest(rows: DataFrame, keys: str | list[str], columns: list[str]) -> DataFrame:
    """Per ``keys``, the row that the latest micro-batch wrote."""
    keys = [keys] if isinstance(keys, str) else keys
    latest = F.max_by(F.struct(*columns), "batch_id").alias("_row")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_row.*")


class StateTable:
    """The latest state of every key after each micro-batch.

    A micro-batch writes only the states it changes. Every ``WHOLE_EVERY`` of them all states are
    written together, so that reading never goes further back than that. What is read and written
    follows from the number of the micro-batch alone, so one that is tried again repeats itself.
    """

    WHOLE_EVERY = 16

    def __init__(self, out: str, name: str, keys: list[str], schema: str) -> None:
        self.keys = keys
        self.changes = BatchTable(out, name, schema)
        self.whole = BatchTable(out, f"{name}_whole", schema)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        self.changes.write(changes, batch_id)
        if batch_id % self.WHOLE_EVERY == self.WHOLE_EVERY - 1:
            self.whole.write(self.after(changes.sparkSession, batch_id), batch_id)

    def after(self, spark: SparkSession, batch_id: int, touched: DataFrame | None = None) -> DataFrame:
        """States after micro-batch ``batch_id``, of the keys in ``touched`` only where given."""
        base = batch_id // self.WHOLE_EVERY * self.WHOLE_EVERY - 1
        rows = self.changes.before(spark, batch_id + 1).where(F.col("batch_id") > base)
        rows = rows.unionByName(self.whole.at(spark, base).withColumn("batch_id", F.lit(base).cast("long")))
        if touched is not None:
            rows = rows.join(touched, self.keys, "left_semi")
        return newest(rows, self.keys, [c for c in self.changes.columns if c not in self.keys])
