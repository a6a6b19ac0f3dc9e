"""Turn a folder's ``documents`` table into packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)``, all
documents that the stage before it kept, and returns the documents it keeps,
with the same columns.  The last returns the packed pieces of the documents.
``python corpus_pipeline.py FOLDER OUTPUT`` runs them.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_rules import clean_lines
from marquee.llm.line_runs import drop_repeated_lines
from marquee.llm.mixing import mix_sources
from marquee.llm.near_copies import near_copies
from marquee.llm.packing import pack, token_pieces, tokenizer_path
from marquee.session import build_session, materialize


def with_columns_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``; ``n_chars`` follows the text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out menus, boilerplate and noise by the line, and reject documents
    that lose half of their text."""
    return with_columns_of(docs, clean_lines(docs).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave a line that three or more documents share in one of them.  A
    document whose lines all go stays, with an empty text."""
    return with_columns_of(docs, drop_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the smallest ``doc_id``.
    Rows without ``doc_id`` stay."""
    copies = near_copies(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources, which weigh by the square root of their size."""
    return mix_sources(docs).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), window=4096), window=4096)


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("source mix", source_mix), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
