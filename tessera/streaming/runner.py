"""Running a stream to completion with exactly-once, restartable output.

Every micro-batch is written by ``foreachBatch`` to its own folder ``<sink>/batch_id=<n>`` in
overwrite mode. A batch that is run again after a failure (the checkpoint replays it with the
same id and the same data) overwrites its own output, so each batch lands exactly once and a
restarted query continues from its checkpoint. Readers fold the batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BatchWriter = Callable[[DataFrame, int], None]


# Every micro-batch costs the same whatever it holds: its plan, its broadcasts and all state partitions.
BATCH_BYTES = 4 << 30


def table_stream(spark: SparkSession, tables_dir: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` of ``tables_dir``: the files of a folder as they
    appear, or a single file, which a stream can only find by its exact name.

    A micro-batch takes files of ``BATCH_BYTES`` together, or ``files_per_batch`` of any size."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    stream = spark.readStream.schema(table.schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    else:
        stream = stream.option("maxBytesPerTrigger", BATCH_BYTES)
    if [f.rsplit("/", 1)[-1] for f in table.inputFiles()] == [f"{name}.parquet"]:
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return stream.parquet(path)


def batch_output(path: str) -> BatchWriter:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_until_done(stream: DataFrame, write: BatchWriter, checkpoint: str, *, output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress and state stay in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch outputs under ``path`` with their ``batch_id``; empty when none was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # no batch has produced output yet
        return spark.createDataFrame([], schema + ", batch_id int")
