"""Mix sources to target weights by Poisson replication.

Every source gets a repetition rate: its share of the mixed corpus over the
share it has now.  Each document is repeated a Poisson number of times with
that mean, drawn from a hash of the document, and all copies are shuffled.
Rates below one thin a source out, rates above one repeat it, and no source
needs to be read as a whole by one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.draws import poisson, uniform
from marquee.llm.rows import packed, quoted, unpacked
from marquee.session import materialize


def smoothed(exponent: float = 0.5) -> Column:
    """Weigh each source by a power of its size, which lifts small sources."""
    return F.pow(F.col("bytes").cast("double"), F.lit(exponent))


def repetition_rates(docs: DataFrame, weights: Column | Mapping[str, float],
                     growth: float = 1.0) -> DataFrame:
    """``source, n_docs, bytes, rate``: how often to repeat each source.

    ``weights`` is a mapping, in which missing sources weigh nothing, or a
    column over ``source, n_docs, bytes``.  Shares are by text bytes, one added
    for each document so that empty ones count.  The mixed corpus has
    ``growth`` times the bytes of ``docs``.  A null source is a source.
    """
    if not isinstance(weights, Column):
        weights = F.coalesce(*[F.when(F.col("source") == k, F.lit(float(v)))
                               for k, v in weights.items()], F.lit(0.0))
    sizes = materialize(
        docs.groupBy(F.col("source"))
        .agg(F.count(F.lit(1)).alias("n_docs"),
             F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("bytes"))
        .withColumn("weight", weights.cast("double")), "source-sizes")
    weight, size = sizes.agg(F.sum("weight"), F.sum("bytes")).first()
    rate = F.col("weight") / F.lit(weight or 1.0) * F.lit(growth * float(size or 0)) / F.col("bytes")
    return sizes.select("source", "n_docs", "bytes", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: Column | Mapping[str, float] | None = None,
                growth: float = 1.0, seed: int = 17) -> DataFrame:
    """The documents of ``docs``, each repeated by its source's rate and all
    shuffled, with ``copy`` counting a document's copies from 0.

    ``weights`` are as in :func:`repetition_rates`; by default sources weigh by
    the square root of their size.  Equal rows are repeated equally often; rows
    that share only their ``doc_id`` are drawn apart.  Null texts and ids are
    kept like any other.  An empty table stays empty.  A column of ``docs``
    named ``copy`` is replaced.
    """
    rates = repetition_rates(docs, smoothed() if weights is None else weights, growth)
    rates = rates.select(F.col("source").alias("mixed_source"), "rate")
    row = F.xxhash64(quoted("doc_id"), quoted("text"))
    drawn = (docs.select(packed(docs).alias("doc"), quoted("source").alias("own_source"),
                         row.alias("row"))
             .join(rates, F.col("own_source").eqNullSafe(F.col("mixed_source")))
             .withColumn("copies", poisson(uniform(F.lit(seed), F.col("row")), F.col("rate"))))
    copies = (drawn.where("copies > 0")
              .select("doc", "row", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1))
                      .alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "row", "copy")))
    return (copies.repartition("place").sortWithinPartitions("place")
            .select(*unpacked(docs, "doc", ["copy"])))
