"""Incremental loads of the rating log with Structured Streaming.

New rating files landing in a folder are read as an append-only stream with a
declared schema.  Progress lives in a checkpoint folder, so a stopped or
crashed load restarts where it left off:

* :func:`start_ratings_load` appends converted rows to a Parquet table.  The
  file sink commits each micro-batch atomically through its metadata log, and
  readers of the table only see committed batches, so a restart neither
  loses nor doubles rows.
* :func:`start_rating_counts` keeps (film, rating) counts up to date.  Each batch
  stores only the counts of its own rows, which readers add up.

No watermark is used: the log's timestamps say when a rating was given, not
when it arrived, and late rows must count in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.casts import epoch_to_timestamp
from marquee.plans.refresh import COUNTS, add_counts
from marquee.sinks.versions import current_version, publish_version
from marquee.sources.catalog import RATINGS_SCHEMA


def rating_file_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                       file_format: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New rating files in ``source_dir`` as a stream (declared schema)."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).format(file_format)
    if file_format == "csv":
        reader = (reader.option("header", True).option("enforceSchema", False)
                  .option("mode", "FAILFAST"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def converted_ratings(stream: DataFrame) -> DataFrame:
    """Rating rows with ``timestamp`` as a UTC timestamp; nothing dropped."""
    return stream.select("userId", "movieId", "rating",
                         epoch_to_timestamp(F.col("timestamp")).alias("timestamp"))


def start_ratings_load(stream: DataFrame, table_path: str, checkpoint_path: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append the converted stream to the Parquet table at ``table_path``.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it keeps running on ``processing_time`` triggers.
    """
    writer = (converted_ratings(stream).writeStream
              .format("parquet")
              .option("path", table_path)
              .option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def load_arrivals(spark: SparkSession, source_dir: str, table_path: str,
                  checkpoint_path: str) -> int:
    """Append the rating files of ``source_dir`` that no earlier call has loaded
    to the table, and return the table's row count.  The checkpoint remembers the
    files; a call that finds none adds nothing."""
    stream = rating_file_stream(spark, source_dir, file_glob="*.parquet")
    start_ratings_load(stream, table_path, checkpoint_path).awaitTermination()
    return spark.read.schema(converted_ratings(stream).schema).parquet(table_path).count()


def start_rating_counts(stream: DataFrame, root: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-(film, rating) counts up to date in the catalogue at ``root``; read
    them with :func:`marquee.plans.refresh.merged_counts`.

    A batch writes rows in proportion to the films and values that it touches, and
    needs no state.  The version that shows its counts also names the batch, so one
    that is replayed after a failure is not counted twice.
    """
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = current_version(spark, root)
        if version.notes.get(checkpoint_path, -1) < batch_id:
            publish_version(spark, root, version, {COUNTS: add_counts(spark, root, version, batch)},
                            {checkpoint_path: batch_id})

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
