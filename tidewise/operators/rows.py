"""Row-level helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_computed(
    df: DataFrame,
    columns: list[Column],
    keep: Callable[[Column], Column],
) -> DataFrame:
    """Select ``columns`` and keep the rows for which ``keep(row)`` holds, where
    ``row`` is the struct of the selected values.

    The values are computed once per row, in one projection.  A plain
    ``select(...).where(...)`` lets the optimizer push the condition below the
    projection and substitute each computed column into it, which evaluates an
    expensive expression (a parse, a normalisation) once more per use.
    Exploding a one-element array puts a generator between the two, which the
    condition cannot be pushed through; both stay in generated code.
    """
    row = F.explode(F.array(F.struct(*columns))).alias("_row")
    return df.select(row).where(keep(F.col("_row"))).select("_row.*")
