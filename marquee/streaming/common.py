"""Stream sources and micro-batch sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.session import fresh_path
from marquee.sources.versioned import remove_folder


def read_stream(spark: SparkSession, table: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``table``, a folder of Parquet files or a single one, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a plain path for a folder, but a pattern may also match a single file.
    path = table.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_batches(df: DataFrame, name: str, checkpoint: str, mode: str,
                  handler: Callable[[DataFrame, int], None], available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch.

    The batch is written first and removed afterwards, so that ``handler`` may read it several
    times without touching the streaming state again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = fresh_path(spark, name)
        batch.write.parquet(path)
        handler(spark.read.schema(batch.schema).parquet(path), batch_id)
        remove_folder(spark, path)

    writer = (df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
