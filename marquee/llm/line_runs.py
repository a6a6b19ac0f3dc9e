"""Remove lines that many documents share, with an index that grows by runs.

The index keeps, for every line, how many documents hold it and the last of
them.  It is a set of runs: Parquet tables of line hashes in sorted order.  Each
batch of documents adds one run at the lowest level.  When a level has
``fanout`` runs, they are merged into one run of the next level, so a line is
rewritten a number of times that grows with the logarithm of the batches, and a
look-up merges few runs.  Lines are then merge-joined with the runs; those found
there as repeated, with another last holder, are taken out of their documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.rows import BLANK_CHARS, ascii_lower, packed, quoted, unpacked
from marquee.session import materialize, new_work_dir

KEY = ["a", "b"]


class LineRuns:
    """Sorted runs of ``a, b, n_docs, last_doc``, by level."""

    def __init__(self, spark: SparkSession, fanout: int = 4,
                 levels: list[list[str]] | None = None) -> None:
        """``levels``: the paths of an index built earlier, to add to it."""
        self.spark, self.fanout, self.levels = spark, fanout, levels or [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``a, b, doc_id``, one row for each line and document."""
        self._write(0, lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"),
                                               F.max("doc_id").alias("last_doc")))

    def _write(self, level: int, run: DataFrame) -> None:
        path = new_work_dir(self.spark, f"line-run-{level}")
        run.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._merged(runs))

    def _merged(self, runs: list[str]) -> DataFrame:
        tables = [self.spark.read.parquet(path) for path in runs]
        return (reduce(DataFrame.unionByName, tables).groupBy(*KEY)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def repeated(self, least_docs: int) -> DataFrame:
        """``a, b, last_doc`` of the lines that ``least_docs`` documents hold."""
        runs = [path for level in self.levels for path in level]
        return self._merged(runs).where(F.col("n_docs") >= least_docs).select(*KEY, "last_doc")


def line_key(line: Column) -> Column:
    """What makes lines equal: blanks at the ends and the case of A-Z do not."""
    return ascii_lower(F.btrim(line, F.lit(BLANK_CHARS)))


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20,
                        batches: int = 4, fanout: int = 4) -> DataFrame:
    """``docs`` without the lines that other documents repeat, and ``n_lines``
    (before) and ``n_dropped``.

    A line counts if its key has ``least_chars`` characters.  If at least
    ``least_docs`` documents hold it, only the one with the largest ``doc_id``
    keeps it, as often as it has it.  A null or empty text is one empty line; a
    null text stays null.  Rows that share ``doc_id`` and text count as one document;
    rows that share only the ``doc_id`` count apart and keep a line together.  A
    row without ``doc_id`` loses the line to any row that has one.  Columns of ``docs`` named ``n_lines`` or
    ``n_dropped`` are replaced.  ``batches`` says in how many parts the index is
    built; it changes no result.
    """
    text = F.coalesce(quoted("text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    row = F.xxhash64(text)
    keys = F.filter(F.transform(lines, lambda x, i: F.struct(line_key(x).alias("key"), i.alias("at"))),
                    lambda x: F.char_length(x["key"]) >= least_chars)
    found = materialize(
        docs.select(quoted("doc_id").alias("doc_id"), row.alias("row"), F.explode(keys).alias("line"))
        .select("doc_id", "row", "line.at", F.xxhash64("line.key").alias("a"),
                F.xxhash64(F.lit(1), "line.key", F.lit(2)).alias("b")), "lines")
    runs = LineRuns(docs.sparkSession, fanout)
    per_doc = found.groupBy("doc_id", "row", *KEY).agg(F.count(F.lit(1)))
    for batch in range(batches):
        runs.add(per_doc.where(F.pmod(F.col("row"), F.lit(batches)) == batch))
    repeated = runs.repeated(least_docs)
    dropped = (found.join(repeated, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
               .groupBy(F.col("doc_id").alias("of_doc"), F.col("row").alias("of_row"))
               .agg(F.collect_set("at").alias("gone")))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")),
                       lambda i: F.get("lines", i))
    new_text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return (docs.select(packed(docs).alias("doc"), row.alias("row"))
            .join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("of_doc"))
                  & (F.col("row") == F.col("of_row")), "left")
            .withColumn("lines", F.split(F.coalesce(F.col("doc.text"), F.lit("")), "\n", -1))
            .withColumn("n_lines", F.size("lines").cast("long"))
            .withColumn("n_dropped", F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long"))
            .withColumn("doc", F.col("doc").withField("text", new_text))
            .select(*unpacked(docs, "doc", ["n_lines", "n_dropped"])))
