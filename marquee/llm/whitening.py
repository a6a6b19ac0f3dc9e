"""Whiten embeddings: turn them so that their dimensions no longer correlate and
all vary by one.

The rows are taken as a tall matrix A, centred, and orthogonalised by shifted
CholeskyQR: one pass over the rows adds up the Gram matrix of A, its Cholesky
factor R gives A / R by a triangular solve, and further passes orthogonalise
that again, which removes the rounding errors of the first.  The product of the
factors is the R of a QR decomposition of A.  Its singular vectors are the
components, and its singular values say how much the rows vary along them, so
the covariance is never formed at the squared condition of A.

Every pass reads the rows where they lie and moves one small matrix a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import packed, reach_workers, sent, unpacked

#: Passes that orthogonalise the rows; the first leaves rounding errors that
#: grow with the condition of the data.
PASSES = 3
#: Added to the diagonal of a Gram matrix, as a share of its trace, so that it
#: has a Cholesky factor even where columns depend on each other.
SHIFT = 1e-14
#: Components that vary by less than this share of the first one hold only
#: rounding errors and are left out.
LEAST_SHARE = 1e-12
#: Partial sums that one task adds up at most, in two levels.
FAN = 1024


@dataclass(frozen=True)
class Whitening:
    """``rows`` and the ``sums`` of their dimensions; ``components`` in columns,
    with the ``variances`` along them and the variance of all dimensions."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``rows`` times the distance from the mean in each dimension, exactly."""
        return self.rows * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.rows @ (self.components / np.sqrt(self.variances))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))),
                      F.lit(False)) & (F.size(vector) > 0)


def fixed_point(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Entries as whole numbers, ``floor(scale * entry) + shift``, whose sums are
    exact in any order."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + shift)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def added(vectors: DataFrame, width: int, kind: str,
          part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over all batches of ``vectors``; no task meets
    more than some ``FAN`` of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch.column(0), width)) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.record_batch({"part": pa.array([total.ravel().tolist()])})

    def total(parts: F.Column) -> F.Column:
        rows = F.collect_list(parts)
        return F.reduce(F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0))), rows[0],
                        lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("part")

    reach_workers()
    partial = vectors.mapInArrow(add, f"part array<{kind}>")
    groups = partial.groupBy(F.spark_partition_id() % FAN).agg(total(F.col("part")))
    return np.array(groups.agg(total(F.col("part"))).first()[0])


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all rows of ``vectors``: one column of whole numbers, as
    :func:`fixed_point` gives them, of equal length.  None without rows.

    Up to ``components`` components are kept; dimensions that do not vary, or that
    depend on others, leave fewer.
    """
    first = vectors.first()
    if first is None:
        return None
    width = len(first[0])
    sums = added(vectors, width, "long", lambda x: np.append(x.sum(0), len(x)))
    rows, sums = int(sums[-1]), sums[:-1]

    factor = np.eye(width)
    for _ in range(PASSES):
        sent_factor = sent(factor)

        def gram(x: np.ndarray) -> np.ndarray:
            # Solves Q @ factor = centred rows.
            q = np.linalg.solve(sent_factor.value.T, ((rows * x - sums) / rows).T)
            return q @ q.T

        g = added(vectors, width, "double", gram).reshape(width, width)
        shift = max(SHIFT * np.trace(g), np.finfo(float).tiny)
        factor = np.linalg.cholesky(g + shift * np.eye(width)).T @ factor
    _, singular, turned = np.linalg.svd(factor)
    variances = singular ** 2 / rows
    kept = min(components, int((variances > max(LEAST_SHARE * variances[0], 1e-200)).sum()))
    return Whitening(rows, sums, turned[:kept].T, variances[:kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, in its
    worst entry, measured over all rows."""
    width, kept = model.components.shape
    known = sent(model)

    def gram(x: np.ndarray) -> np.ndarray:
        w = known.value.whitened(x)
        return w.T @ w

    covariance = added(vectors, width, "double", gram).reshape(kept, kept) / model.rows
    return float(np.abs(covariance - np.eye(kept)).max(initial=0.0))


def whiten(docs: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``docs`` with ``whitened`` (one number for each component) and ``deviation``:
    the squared distance from the mean times the squared number of rows, exactly,
    or null where that passes 63 bits.

    ``vector`` is a column like the one that the model was fitted on.  Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    known = sent(model)

    def whitened(column: pa.Array) -> pa.Array:
        x = matrix(column, len(known.value.sums))
        away = known.value.deviations(x)
        fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 62.9
        squares = pa.array(np.where(fits, (away * away).sum(1), 0), mask=~fits)
        return pa.StructArray.from_arrays([pa.array(known.value.whitened(x).tolist(), pa.list_(pa.float64())),
                                           squares], ["whitened", "deviation"])

    found = F.arrow_udf(whitened, "whitened array<double>, deviation long")
    rows = docs.select(packed(docs).alias("doc"), found(F.col(vector)).alias("found"))
    return (rows.select("doc", "found.whitened", "found.deviation")
            .select(*unpacked(docs, "doc", ["whitened", "deviation"])))
