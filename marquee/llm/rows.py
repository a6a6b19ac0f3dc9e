"""Carry a caller's columns next to an operator's own without name clashes."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of blanks, tabs and line ends, in Java's pattern syntax.
BLANKS = r"[\x20\x09-\x0D]+"


def quoted(name: str) -> Column:
    """The column of that exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that an operator can add
    columns of any name beside them."""
    return F.struct(*[quoted(c) for c in docs.columns])


def unpacked(docs: DataFrame, doc: str, added: Sequence[str]) -> list[Column]:
    """The columns of ``docs`` out of the struct ``doc``, except those that the
    operator's ``added`` columns replace, then the added ones."""
    taken = {name.lower() for name in added}
    own = [F.col(doc).getField(c).alias(c) for c in docs.columns if c.lower() not in taken]
    return own + [F.col(name) for name in added]
#: The characters of BLANKS, for trimming.
BLANK_CHARS = " \t\n\x0b\f\r"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The runs of non-blank characters; none for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANKS))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is.

    ``translate`` looks up every character, so it is left for the texts in
    which ``lower`` would change other letters too.
    """
    other_capitals = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"
    plain = (F.octet_length(text) == F.char_length(text)) | ~text.rlike(other_capitals)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, LETTERS, LETTERS.lower()))


def reach_workers() -> SparkContext:
    """Put the folder that this library was imported from on the path of the
    active session's Python workers, and return its context.

    This helps where they run beside the driver; a cluster has the library installed.
    """
    context = SparkSession.active().sparkContext
    home = os.path.abspath(os.path.join(os.path.dirname(__file__), "..", ".."))
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
    return context


def sent(value: Any) -> Broadcast:
    """Send ``value`` to the Python workers of the active session."""
    return reach_workers().broadcast(value)


def in_slices(function: Callable[[pa.Array], pa.Array], rows: int = 500) -> Callable[[pa.Array], pa.Array]:
    """``function`` applied to a few rows of a batch at a time, so that a worker
    holds the Python objects of those rows only."""
    def applied(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(column.slice(i, rows)) for i in range(0, max(len(column), 1), rows)])

    return applied
