"""Monthly revenue per bank, kept current while payments are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.common import MONEY, TOTAL
from ..session import shared_dir
from .state import BatchTable

#: What makes two ledger rows copies of one payment; a missing reference counts as an empty one.
PAYMENT_KEY = ["reference", "date", "customer_name", "amount", "bank"]
_SEEN = f"month_start date, reference string, date timestamp_ntz, customer_name string, amount {MONEY}, bank string"
_TOTALS = f"month_start date, bank string, revenue {TOTAL}, payments long, repeats long, last_loaded timestamp"


class LiveRevenue:
    """Revenue, payments and repeated payments per month and bank, stored after each batch.

    A payment that overlapping files bring again is counted once. The payments counted so
    far are kept by month, and a batch reads only the months that it has payments for,
    however old they are. Neither the order of arrival nor the division into batches
    changes the result.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.seen = BatchTable(spark, f"{folder}/seen", _SEEN, ("month_start",))
        self.totals = BatchTable(spark, f"{folder}/totals", _TOTALS)

    def add(self, batch: DataFrame, number: int) -> None:
        """Count the payments of one batch; doing it again changes nothing."""
        shared_dir(self.spark)
        month = F.to_date(F.date_trunc("month", "date"))
        new = batch.select(month.alias("month_start"), F.coalesce("reference", F.lit("")).alias("reference"), *PAYMENT_KEY[1:], "created_at") \
            .groupBy("month_start", *PAYMENT_KEY).agg(F.count("*").alias("copies"), F.max("created_at").alias("last_loaded")).checkpoint()
        months = [r[0] for r in new.select("month_start").distinct().collect()]
        seen = self.seen.read(number - 1).where(F.col("month_start").isin(months)) \
            .select("month_start", *PAYMENT_KEY, F.lit(0).cast("long").alias("copies"), F.lit(None).cast("timestamp").alias("last_loaded"))
        # Grouping puts missing names and banks together, which a join would not.
        counted = new.withColumn("known", F.lit(False)).union(seen.withColumn("known", F.lit(True))) \
            .groupBy("month_start", *PAYMENT_KEY) \
            .agg(F.sum("copies").alias("copies"), F.max("last_loaded").alias("last_loaded"), F.max("known").alias("known")) \
            .where("copies > 0").checkpoint()
        first = F.when(F.col("known"), 0).otherwise(1)
        added = counted.select("month_start", "bank", (F.col("amount") * first).cast(TOTAL).alias("revenue"), first.cast("long").alias("payments"),
                               (F.col("copies") - first).alias("repeats"), "last_loaded")
        totals = self.current(number - 1).union(added).groupBy("month_start", "bank").agg(
            F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("payments").alias("payments"), F.sum("repeats").alias("repeats"),
            F.max("last_loaded").alias("last_loaded")).checkpoint()
        self.seen.put(counted.where("not known"), number)
        self.totals.put(totals, number)

    def current(self, up_to: int | None = None) -> DataFrame:
        """The stored result of the last batch, or of the last one up to a number."""
        stored = self.totals.read(2 ** 62 if up_to is None else up_to)
        last = stored.agg(F.max("batch")).head()[0]
        return stored.where(F.col("batch") == F.lit(last).cast("long")).drop("batch")

    def follow(self, payments: DataFrame) -> StreamingQuery:
        """Count a stream of ledger rows until all that has arrived is counted; a later call goes on from there."""
        return payments.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.folder}/checkpoint") \
            .trigger(availableNow=True).start()
