"""Rating-log aggregation: counts per film and rating value, and their pivot.

The rating log is the largest input and one film can hold a large share of
it.  Every step aggregates before it shuffles: the (film, rating) count is a
partially aggregated ``groupBy``, so a hot film shrinks to one row per
partition and value before the exchange, and the pivot and the join with the
film table only see the small per-(film, rating) result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_value_counts(ratings: DataFrame, film: str = "movieId",
                        rating: str = "rating", user: str = "userId") -> DataFrame:
    """Per (film, rating), both non-null: ``count`` of rows with a known user
    (0 when every row of the pair lacks one).  Repeated rows count each time."""
    return (ratings.where(F.col(film).isNotNull() & F.col(rating).isNotNull())
            .groupBy(film, rating).agg(F.count(user).alias("count")))


def rating_column_name(value: float, prefix: str = "rating_") -> str:
    """'rating_' plus the value with its dot as an underscore: 0.5 gives
    'rating_0_5', 5.0 gives 'rating_5_0'."""
    return prefix + repr(float(value)).replace(".", "_").replace("-", "minus_")


def distinct_rating_values(counts: DataFrame, rating: str = "rating") -> list[float]:
    """The distinct rating values, ascending, read from the already
    aggregated counts.  They become the pivot's columns."""
    rows = counts.select(rating).distinct().collect()
    return sorted(float(r[rating]) for r in rows)


def pivot_counts(counts: DataFrame, values: Sequence[float], film: str = "movieId",
                 rating: str = "rating") -> DataFrame:
    """One row per film, one count column per rating value (ascending).

    ``counts`` holds one row per (film, rating), so each cell is that row's
    count, or null when the film has no row with that rating.  Written as one
    conditional aggregate per value: a single partially aggregated shuffle on
    the film key (a generic pivot would first re-aggregate by film and rating).
    """
    values = sorted(float(v) for v in values)
    cells = [F.max(F.when(F.col(rating) == F.lit(v), F.col("count"))).alias(rating_column_name(v))
             for v in values]
    return counts.groupBy(film).agg(*cells)


def attach_rating_counts(films: DataFrame, counts: DataFrame, values: Sequence[float],
                         film_key: str = "kaggle_id", film: str = "movieId",
                         rating: str = "rating") -> DataFrame:
    """Left-join zero-filled count columns onto every film row.

    The pivoted counts hold one row per film, so the join never multiplies
    film rows; films without ratings get 0 in every column, and ratings of
    films missing from ``films`` are ignored.
    """
    pivoted = pivot_counts(counts, values, film, rating)
    names = [rating_column_name(v) for v in sorted(float(v) for v in values)]
    joined = films.join(pivoted, films[film_key] == pivoted[film], "left").drop(pivoted[film])
    return joined.select(*[F.col(f"`{c}`") for c in films.columns],
                         *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                           for n in names])


def rated_films(ratings: DataFrame, film: str = "movieId", rating: str = "rating",
                user: str = "userId") -> DataFrame:
    """Distinct films with at least one rating by a known user."""
    return (ratings.where(F.col(film).isNotNull() & F.col(rating).isNotNull()
                          & F.col(user).isNotNull())
            .select(film).distinct())


def unrated(films: DataFrame, ratings: DataFrame, film_key: str = "kaggle_id",
            film: str = "movieId", rating: str = "rating", user: str = "userId") -> DataFrame:
    """Distinct ``film_key`` values with no rating by a known user."""
    rated = rated_films(ratings, film, rating, user)
    keys = films.select(film_key).distinct()
    return keys.join(rated, keys[film_key] == rated[film], "left_anti")
