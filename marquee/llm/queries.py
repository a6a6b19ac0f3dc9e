"""Corpus reports: each applies one operator to the whole ``documents`` table
of a folder and returns a slim row per document, with digests for the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (bilinear, exact_copies, licences, line_rules, line_runs, mixing,
                         near_copies, neighbours, packing, phrases, sharding, toxicity, whitening)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with its sources mixed by the square root of their sizes:
    every copy of every document, in shuffled order."""
    return mixing.mix_sources(documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes when the corpus is shuffled into 16 shards of
    equal row counts."""
    placed = sharding.shard_documents(documents(spark, data_dir), shards=16)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one of its exact copies that stays."""
    digest = sha256(exact_copies.normalised(F.col("text"))).alias("text_sha256")
    return exact_copies.exact_copies(documents(spark, data_dir), carry=[digest])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over each text, and whether it passes the base rules (50 words,
    at most half of them in repeated windows) and the line rules."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.col("text").alias("whole_text"))
    judged = line_rules.text_counts(line_rules.clean_lines(docs), "whole_text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"),
                         (F.col("kept") & ~failed).alias("kept"), "kept_share")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to other documents."""
    cleaned = line_runs.drop_repeated_lines(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def document_remainder() -> Column:
    """A number from 0 to 4 that the ``doc_id`` decides, to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence sentences and licences that each text states."""
    return licences.scan_licences(documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    tokenizer = packing.tokenizer_path("word_bpe_49k.json")
    pieces = packing.token_pieces(documents(spark, data_dir), tokenizer, window=4096)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("ids").alias("ids_crc32")), window=4096)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's probability under a unigram and the log-bilinear model, which
    learn from four fifths of the documents."""
    docs = documents(spark, data_dir).select("doc_id", "text", (document_remainder() == 1).alias("held_out"))
    model = bilinear.fit(docs.where("not held_out"))
    return bilinear.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram").alias("base_score"), "score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word
    shingles, and whether it is the one to keep."""
    found = near_copies.near_copies(documents(spark, data_dir), shingle_words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is toxic, learnt from four fifths of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(document_remainder() != 0))
    scored = docs.select("doc_id", (document_remainder() == 0).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, out of all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10).select(
        F.col("query_id"), "rank", "vec_id", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector along the 32 directions in which the vectors vary most, with
    equal variance in all of them: one row for each vector and component."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(whitening.usable(F.col("embedding")))
    fixed = vectors.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("x"))
    model = whitening.fit_whitening(fixed.select("x"), components=32)
    columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double,"
               " identity_error double")
    if model is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(e / model.total)) for e in model.variances])
    return (whitening.whiten(fixed, "x", model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(whitening.identity_error(fixed.select("x"), model)).alias("identity_error")))


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, data_dir), min_count=10, max_words=3, top=2000)
