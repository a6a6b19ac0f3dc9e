"""Tables about the films of the film table: credits, genres and where each raw
record went.

They start from the pairs that the film table keeps, and read only the fields
that they need from either source.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.cells import json_string
from marquee.functions.text import parse_release_date
from marquee.operators.reconcile import date_conflict
from marquee.operators.records import FIELDS, filter_key_presence, parse_records
from marquee.plans.movies import kept_pairs, matched_pairs, metadata_side, wiki_side
from marquee.plans.wiki import (DIRECTOR_KEYS, EPISODES_KEY, film_records, release_date_text,
                                with_imdb_id)
from marquee.session import materialize

#: Credit fields of the film table that name people.
PEOPLE_FIELDS = ["director", "producers", "writers", "starring", "cinematography", "editors",
                 "composers"]


def film_credits(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per credited name: ``imdb_id, role, position, name``.

    ``position`` counts the items of the role's list from 1, null items too,
    which give no row.  Each film counts once, however many metadata rows it has.
    """
    pairs = kept_pairs(wiki_side(records, ["release_date"], credits=True),
                       metadata_side(metadata, ["imdb_id", "id", "release_date"]))
    # The lists come from the one wiki record of the film, so any copy will do.
    films = pairs.select("imdb_id", *PEOPLE_FIELDS).dropDuplicates(["imdb_id"])
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("names"))
                      for role in PEOPLE_FIELDS])
    return (films.select("imdb_id", F.inline(roles))
            .select("imdb_id", "role", F.posexplode("names").alias("at", "name"))
            .where("name is not null")
            .select("imdb_id", "role", (F.col("at") + 1).alias("position"), "name"))


def genre_names(genres: F.Column) -> F.Column:
    """The different names in a genre list such as ``[{'id': 18, 'name': 'Drama'}]``;
    null for text that is no such list."""
    items = F.from_json(genres, "array<struct<name:string>>", {"allowSingleQuotes": "true"})
    names = F.filter(F.transform(items, lambda g: g["name"]), lambda n: n.isNotNull())
    return F.when(genres.rlike(r"^\s*\["), F.array_distinct(names))


def genre_ratings(records: DataFrame, metadata: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, films, ratings, mean_rating`` over the films of the film table.

    A film counts in each of its genres.  Ratings without a user or a value do
    not count; ``mean_rating`` is null for a genre that nobody rated.  The log is
    added up per film before it meets the genres.
    """
    pairs = kept_pairs(wiki_side(records, ["release_date"]),
                       metadata_side(metadata, ["imdb_id", "id", "release_date", "genres"]))
    films = pairs.select("kaggle_id", F.explode(genre_names(F.col("genres"))).alias("genre")).distinct()
    rated = (ratings.where("userId is not null and rating is not null")
             .groupBy(F.col("movieId").alias("kaggle_id"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    return (films.join(rated, "kaggle_id", "left").groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
                 (F.sum("total") / F.sum("n")).alias("mean_rating")))


def record_outcomes(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """What became of every raw record: ``pos, imdb_id, outcome, film_rows``.

    ``outcome`` is the first step that dropped the record: ``not_film``,
    ``no_id``, ``duplicate`` (an earlier record has its id), ``no_metadata`` or
    ``date_conflict`` (all its matches are bad); else ``loaded``.  ``film_rows``
    counts its rows in the film table.
    """
    parsed = with_imdb_id(parse_records(records, keep_non_objects=True)).select("pos", "imdb_id")
    wiki = wiki_side(records, ["release_date"])
    pairs = matched_pairs(wiki, metadata_side(metadata, ["imdb_id", "id", "release_date"]))
    conflict = F.coalesce(date_conflict(F.col("release_date_wiki"), F.col("release_date_kaggle")),
                          F.lit(False))
    matched = pairs.groupBy("pos").agg(F.count_if(~conflict).alias("rows"))
    films = film_records(parse_records(records)).select("pos", F.lit(True).alias("film"))
    firsts = wiki.select("pos", F.lit(True).alias("first"))
    outcome = (F.when(F.col("film").isNull(), "not_film").when(F.col("imdb_id").isNull(), "no_id")
               .when(F.col("first").isNull(), "duplicate").when(F.col("rows").isNull(), "no_metadata")
               .when(F.col("rows") == 0, "date_conflict").otherwise("loaded"))
    return (parsed.join(films, "pos", "left").join(firsts, "pos", "left").join(matched, "pos", "left")
            .select("pos", "imdb_id", outcome.alias("outcome"),
                    F.coalesce("rows", F.lit(0)).alias("film_rows")))


def composed(text: Column) -> Column:
    """``text`` with each accent joined to its letter (Unicode form NFC), for which
    Spark has no function."""
    def normal(column: pa.Array) -> pa.Array:
        return pa.array([t and normalize("NFC", t) for t in column.to_pylist()], pa.string())

    return F.arrow_udf(normal, "string")(text)


def comparable_title(title: Column) -> Column:
    """A title without differences in case, spacing and the encoding of accents; null
    if it is blank."""
    spaced = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def link_by_title(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Films that the id join loses: ``pos, outcome, kaggle_id``.

    Records of films that did not reach the film table, copies aside, are linked to the
    metadata films that it lacks, by title and release year.  A record that fits
    several films is left out.
    """
    lost = record_outcomes(records, metadata).where("outcome not in ('loaded', 'duplicate')").select("pos", "outcome")
    films = filter_key_presence(parse_records(records), any_of=DIRECTOR_KEYS, none_of=[EPISODES_KEY])
    # Stored, since filters on titles would compose them again.
    wiki = materialize(films.select("pos", composed(json_string(F.col(FIELDS)["title"])).alias("title"),
                                    release_date_text(F.col(FIELDS)).alias("released")), "wiki-titles")
    wiki = (wiki.select("pos", comparable_title(F.col("title")).alias("title"),
                        F.year(parse_release_date(F.col("released"))).alias("year")).join(lost, "pos"))
    meta = metadata_side(metadata, ["imdb_id", "id", "title", "release_date"])
    loaded = kept_pairs(wiki_side(records, ["release_date"]), meta.drop("title")).select("kaggle_id")
    free = (materialize(meta.join(loaded, "kaggle_id", "left_anti")
                        .select("kaggle_id", composed(F.col("title")).alias("title"), F.year("release_date").alias("year")),
                        "free-titles")
            .select("kaggle_id", comparable_title(F.col("title")).alias("title"), "year").distinct())
    return (wiki.join(free, ["title", "year"]).groupBy("pos", "outcome")
            .agg(F.min("kaggle_id").alias("kaggle_id"), F.max("kaggle_id").alias("other"))
            .where("kaggle_id = other").drop("other"))
