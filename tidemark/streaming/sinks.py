"""A keyed, append-only sink for streaming aggregations.

A streaming aggregation in update mode emits the current value of every key
it touched in a micro-batch. ``KeyedSink`` appends those rows under the
batch id (overwriting that batch's folder, so a retried batch is
idempotent), and its view keeps the newest value per key. Nothing is
rewritten per batch; the view resolves on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeyedSink:
    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self._schema: StructType | None = None

    @property
    def parts(self) -> str:
        return f"{self.root}/parts"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._schema = batch.schema
        batch.write.mode("overwrite").parquet(f"{self.parts}/batch={batch_id}")

    def view(self, schema: StructType | None = None) -> DataFrame:
        """The newest emitted row per key."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.parts)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return self.spark.createDataFrame([], schema or self._schema)
        rows = self.spark.read.parquet(self.parts)
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return rows.withColumn("_newest", F.row_number().over(w)).filter(F.col("_newest") == 1).drop(
            "_newest", "batch"
        )


def run_available(spark: SparkSession, updates: DataFrame, sink: KeyedSink, checkpoint: str,
                  query_name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop. Progress is kept in ``checkpoint``, so a later call
    resumes where this one stopped."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
