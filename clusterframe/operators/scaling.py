"""Bringing vector columns to one scale, learned from one table and applied to others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.vectors import double_literal, ident


def fit_scaler(points: DataFrame, d: int, features: str = "features") -> list[tuple[float, float]]:
    """Mean and sample standard deviation of every coordinate, in one scan.

    A coordinate with a single value, or one row only, has deviation 0.
    Without rows the list is empty.
    """
    f = ident(features)
    stats = [f"{s}({f}[{i}])" for i in range(d) for s in ("avg", "stddev_samp", "min", "max")]
    row = points.agg(*map(F.expr, stats)).first()
    if row is None or row[0] is None:
        return []
    columns = [row[4 * i : 4 * i + 4] for i in range(d)]
    return [(mean, 0.0 if low == high else deviation) for mean, deviation, low, high in columns]


def scaled(scaler: Sequence[tuple[float, float]], features: str = "features") -> Column:
    """``(value - mean) / deviation`` of each coordinate, 0 where the deviation is."""
    f = ident(features)
    values = [
        f"({f}[{i}] - {double_literal(mean)}) / {double_literal(deviation)}" if deviation else "0.0D"
        for i, (mean, deviation) in enumerate(scaler)
    ]
    return F.expr(f"array({', '.join(values)})")
