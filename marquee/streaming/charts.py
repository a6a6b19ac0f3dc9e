"""Monthly charts of the most rated films, kept up to date from a rating stream.

A batch adds the counts of its own rows, and only the months that it touches get a new
chart.  Months are never closed: a late rating changes the chart of its own month,
however long past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.casts import epoch_to_timestamp
from marquee.plans.refresh import add_delta, new_folder
from marquee.sinks.versions import current_version, publish_version

MONTHS, CHARTS = "monthly_ratings", "monthly_charts"


def monthly_ratings(ratings: DataFrame) -> DataFrame:
    """``month, movieId, ratings, total`` of the rows with a user and a rating; a month
    is known by its first day (UTC)."""
    return (ratings.where("userId is not null and rating is not null")
            .groupBy(F.trunc(epoch_to_timestamp(F.col("timestamp")).cast("date"), "month").alias("month"), "movieId")
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total")))


def added_up(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("month", "movieId").agg(F.sum("ratings").alias("ratings"), F.sum("total").alias("total"))


def charts(months: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most rated films of each month; equal numbers go by the smaller id."""
    order = Window.partitionBy("month").orderBy(F.desc("ratings"), "movieId")
    return (months.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("month", "rank", F.col("movieId").alias("kaggle_id"), "ratings",
                    (F.col("total") / F.col("ratings")).alias("mean_rating")))


def start_monthly_charts(stream: DataFrame, films: DataFrame, root: str, checkpoint_path: str,
                         top: int = 10) -> StreamingQuery:
    """Bring the charts in the catalogue at ``root`` up to date with all ratings that
    have arrived, and stop; read them with :func:`current_charts`.

    ``films`` holds the ``kaggle_id`` of the films that count, and is read with every
    batch.  A new start goes on after the last finished batch.  The version that shows a
    batch's charts also names the batch, so one that is replayed is not counted twice.
    """
    known = films.select(F.col("kaggle_id").alias("movieId")).distinct()

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = current_version(spark, root)
        if before.notes.get(checkpoint_path, -1) >= batch_id:
            return
        counts = monthly_ratings(batch).join(known, "movieId", "left_semi").select("month", "movieId", "ratings", "total")
        deltas = add_delta(spark, root, before, MONTHS, counts, added_up)
        touched = spark.read.parquet(deltas[-1]).select("month").distinct()
        new = charts(added_up(spark.read.parquet(*deltas).join(touched, "month", "left_semi")), top)
        if CHARTS in before.tables:
            new = before.read(spark, CHARTS).join(touched, "month", "left_anti").unionByName(new)
        folder = new_folder(root, CHARTS)
        new.write.parquet(folder)
        publish_version(spark, root, before, {MONTHS: deltas, CHARTS: [folder]}, {checkpoint_path: batch_id})

    return (stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_batch)
            .trigger(availableNow=True).start())


def current_charts(spark: SparkSession, root: str) -> DataFrame:
    """``month, rank, kaggle_id, ratings, mean_rating`` after the batches so far."""
    version = current_version(spark, root)
    if CHARTS not in version.tables:
        return spark.createDataFrame([], "month date, rank int, kaggle_id long, ratings long, mean_rating double")
    return version.read(spark, CHARTS)
