"""Column-expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once: a column used several times
    inside a lambda is otherwise computed again for each element."""
    return F.transform(F.array(value), body)[0]


def number_list(values: list[float]) -> Column:
    """A constant array of doubles. One text literal, so the plan stays small."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")
