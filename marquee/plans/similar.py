"""Find films that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

#: Films in a block, about.  A user with more likes has several blocks, which are paired
#: one by one, so that such a user is spread over many tasks.
BLOCK = 256


def paired_blocks(likes: DataFrame) -> DataFrame:
    """``userId, block, other_block, films, others``: each pair of a user's blocks once,
    a block with itself included.  Most users have one block, so their likes are held
    in a single row, however many films there are."""
    busy = (likes.groupBy("userId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
            .select("userId", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("movieId"), F.coalesce("blocks", F.lit(1)))
    mine = materialize(likes.join(busy, "userId", "left").groupBy("userId", block.alias("block"))
                       .agg(F.collect_list("movieId").alias("films")), "liked-films")
    several = mine.join(busy.select("userId"), "userId", "left_semi")
    theirs = several.select("userId", F.col("block").alias("other_block"), F.col("films").alias("others"))
    return (mine.select("userId", "block", F.col("block").alias("other_block"), "films", F.col("films").alias("others"))
            .unionByName(several.join(theirs, "userId").where("block < other_block")
                         .repartition("userId", "block", "other_block")))


def liked_together(likes: DataFrame, min_common: int = 5) -> DataFrame:
    """``film, other, common_users``: each pair of films that at least ``min_common``
    users like, once, with ``film < other``.

    ``likes`` holds distinct ``userId, movieId``.  Pairs are counted where they arise
    before they are shuffled.
    """
    pairs = (paired_blocks(likes).select("block", "other_block", "others", F.explode("films").alias("a"))
             .select("block", "other_block", "a", F.explode("others").alias("b"))
             .where("block < other_block or a < b"))
    return (pairs.groupBy(F.least("a", "b").alias("film"), F.greatest("a", "b").alias("other"))
            .agg(F.count(F.lit(1)).alias("common_users")).where(F.col("common_users") >= min_common))


def similar_films(likes: DataFrame, min_common: int = 5, top: int = 10) -> DataFrame:
    """The ``top`` films most liked by the same users, for each film:
    ``kaggle_id, rank, similar_id, common_users, similarity``.

    Similarity is the share of users who like both among those who like either.  Equal
    ones go by more common users, then by the smaller id.  Repeated ``userId, movieId``
    rows count once.
    """
    likes = materialize(likes.select("userId", "movieId").distinct(), "likes")
    # A film with fewer users can't be in a pair.
    users = materialize(likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("users"))
                        .where(F.col("users") >= min_common), "film-likes")
    pairs = liked_together(materialize(likes.join(users, "movieId", "left_semi"), "shared-likes"), min_common)
    compared = (pairs.join(users.toDF("film", "film_users"), "film").join(users.toDF("other", "other_users"), "other")
                .withColumn("similarity", F.col("common_users")
                            / (F.col("film_users") + F.col("other_users") - F.col("common_users"))))
    ways = F.array(F.struct(F.col("film").alias("kaggle_id"), F.col("other").alias("similar_id")),
                   F.struct(F.col("other").alias("kaggle_id"), F.col("film").alias("similar_id")))
    best = Window.partitionBy("kaggle_id").orderBy(F.desc("similarity"), F.desc("common_users"), "similar_id")
    ranked = (compared.select(F.inline(ways), "common_users", "similarity")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
              .select("kaggle_id", "rank", "similar_id", "common_users", "similarity"))
    # A few rows a film; stored, so that reading them again pairs no likes again.
    return materialize(ranked, "similar-films")
