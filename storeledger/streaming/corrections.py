"""Streaming application of the correction feed to a stored line table.

Corrections land as files in a folder and are read as a file stream with a
declared schema. Each micro-batch is merged into the :class:`LineTable`:
updates and deletes are applied in place, field by field, only when they are
newer (by ``changed_at``, then ``change_id``) than what the line already
carries, so late arrivals never override later changes and a batch replayed
after a restart has no further effect. Changes matching no line are set
aside in the table's quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storeledger.functions.columns import LINE_CORRECTIONS_SCHEMA
from storeledger.operators.corrections import LineTable


def correction_stream(spark: SparkSession, landing_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_CORRECTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def start_correction_merge(table: LineTable, landing_path: str, checkpoint_path: str,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) merging landed corrections into ``table``."""
    stream = correction_stream(table.spark, landing_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
                    .option("checkpointLocation", checkpoint_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
