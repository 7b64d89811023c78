"""Keeping rows by a condition on fields derived from a parsed record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """The rows where ``condition`` holds, projected to ``columns`` (named).

    A plain ``filter`` on columns derived from a parsed JSON record is pushed
    below the projection that parses it, so each record would be parsed once
    for the filter and again for the output. ``inline`` of an optional
    one-row array keeps or drops the row inside one generator step, which
    filters are not pushed through: each record is parsed exactly once, and
    the step stays in the same whole-stage code.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
