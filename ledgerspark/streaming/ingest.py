"""Load statement files as they arrive, each payment exactly once, resuming after a stop.

Arriving raw rows land in an inbox folder as Parquet files. A file-stream source picks them
up in arrival order. The rows of a statement may come in several inbox files: the stream
keeps the lines of every statement that it has begun, reads a statement again as a whole
when more of it arrives, and puts the result in place of what the ledger held of it.

Every step of a micro-batch replaces its own earlier output, so a batch that is run again
after a stop loses and doubles nothing. Statements that the ledger has from elsewhere are
refused. Back-dated payments are always accepted, so there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import normalise_statements
from ..operators.store import LedgerTable
from ..session import shared_dir
from ..sources.tables import RAW_ROW_SCHEMA
from .state import BatchTable


def ingest_stream(spark: SparkSession, inbox: str, table: LedgerTable, checkpoint: str,
                  loaded_elsewhere: DataFrame | None = None, files_per_batch: int = 1,
                  available_now: bool = True) -> StreamingQuery:
    """Start the load; with ``available_now`` it stops once the inbox is drained.

    The lines of the loaded statements are kept under ``checkpoint``.
    """
    begun = BatchTable(spark, f"{checkpoint}/statements", "file_source string")
    lines = BatchTable(spark, f"{checkpoint}/lines", RAW_ROW_SCHEMA)
    refused = None
    if loaded_elsewhere is not None:
        refused = loaded_elsewhere.where(F.col("file_source").isNotNull()).select("file_source").distinct()
        if available_now:
            # A load that ends with the inbox looks once, at its start, not again for every batch.
            shared_dir(spark)
            refused = refused.checkpoint()

    def load(batch: DataFrame, number: int) -> None:
        shared_dir(spark)
        files = batch.where("file_source is not null").select("file_source").distinct()
        # Names that a stopped run of this very batch noted count as begun: the ledger may hold them since.
        known = begun.read(number)
        new = table.not_loaded(files.join(known, "file_source", "left_anti"))
        if refused is not None:
            new = new.join(refused, "file_source", "left_anti")
        files = files.join(known, "file_source", "left_semi").union(new).checkpoint()
        begun.put(files, number)
        # The names are broadcast, so the lines stay where they are.
        lines.put(batch.join(F.broadcast(files), "file_source", "left_semi"), number)
        # Only the batches that brought some of these statements are read again.
        parts = [r[0] for r in begun.read(number).join(files, "file_source", "left_semi").select("batch").distinct().collect()]
        whole = lines.read(number).where(F.col("batch").isin(parts)).join(F.broadcast(files), "file_source", "left_semi").drop("batch")
        table.replace(normalise_statements(whole), files)

    stream = (spark.readStream.schema(RAW_ROW_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(inbox))
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
