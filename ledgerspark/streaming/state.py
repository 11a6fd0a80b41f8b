"""Tables that a stream's micro-batches write to, one part for each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchTable:
    """Rows kept by a stream in a folder of its own, with the number of the batch that wrote them.

    A batch that runs again after a stop replaces its own rows and no others.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, partitions: tuple[str, ...] = ()):
        self.spark, self.path, self.partitions = spark, path, [*partitions, "batch"]
        self.schema = T.StructType(list(spark.createDataFrame([], schema).schema.fields)).add("batch", "long")
        # An empty write makes the folder, so that the first batch has something to read.
        spark.createDataFrame([], self.schema).write.partitionBy(*self.partitions).mode("append").parquet(path)

    def read(self, up_to: int) -> DataFrame:
        """The rows of all batches up to this one."""
        return self.spark.read.schema(self.schema).parquet(self.path).where(F.col("batch") <= up_to)

    def put(self, rows: DataFrame, batch: int) -> None:
        rows.withColumn("batch", F.lit(batch).cast("long")).select(self.schema.names) \
            .write.partitionBy(*self.partitions).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path)
