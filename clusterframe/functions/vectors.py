"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns.

Centers are small (k x d numbers), so they travel inside the expression as
literals and no join or shuffle is needed to score a row. For moderate k x d
the arithmetic is unrolled into plain additions and multiplications, which
whole-stage code generation compiles; larger center sets are scored in Arrow
batches, so the generated code stays within the JVM's method size limit.

Expressions are written as SQL text and parsed once by Spark: a wide
expression assembled operator by operator through the Python API costs
hundreds of gateway round trips, which would dominate every Lloyd round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many center coordinates (k x d) the distances are unrolled into
# one generated expression; larger center sets are scored in Arrow batches
# (see ``operators.wide``), because the generated code would outgrow a JVM
# method and take seconds to compile for every new set of centers.
UNROLL_LIMIT = 200

_REFUSED = "raise_error('a vector is missing, has another length than the centers or is not finite')"


def unrolled(centers: Sequence[Sequence[float]]) -> bool:
    """True when a center set is small enough for the unrolled expression."""
    return bool(centers) and len(centers) * len(centers[0]) <= UNROLL_LIMIT


def ident(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(x: float) -> str:
    """A SQL double literal that reads back to exactly ``x``."""
    x = float(x)
    if not math.isfinite(x):
        raise ValueError("coordinates must be finite")
    text = repr(x).upper()
    if "E" not in text and "." not in text:
        text += ".0"
    return f"({text}D)"


def _coordinate(features: str, i: int, columns: Sequence[str] | None) -> str:
    return ident(columns[i]) if columns is not None else f"{ident(features)}[{i}]"


def squared_distance_sql(features: str, center: Sequence[float], columns: Sequence[str] | None = None) -> str:
    """SQL text of the squared distance from column ``features`` (or from
    one double column per coordinate, ``columns``) to a point."""
    terms = []
    for i, x in enumerate(center):
        diff = f"({_coordinate(features, i, columns)} - {double_literal(x)})"
        terms.append(f"{diff} * {diff}")
    return " + ".join(terms) if terms else "0.0D"


def checked_vector_sql(features: str, d: int) -> str:
    """SQL text of a vector that fails the job unless it has ``d`` finite coordinates."""
    f = ident(features)
    # x - x is 0 for a finite x, NaN for NaN and the infinities, NULL for NULL.
    finite = " + ".join(f"({f}[{i}] - {f}[{i}])" for i in range(d)) or "0.0D"
    return f"CASE WHEN size({f}) = {d} THEN CASE WHEN {finite} = 0.0D THEN {f} ELSE {_REFUSED} END ELSE {_REFUSED} END"


def squared_distance_arrays(a: str, b: str, d: int | None = None) -> Column:
    """Squared Euclidean distance between two array columns.

    With a known length ``d`` the sum is unrolled; otherwise it is an
    ``aggregate`` over ``zip_with``. Arrays of different lengths fail rather
    than give a silent NULL.
    """
    x, y = ident(a), ident(b)
    if d is not None:
        dist = " + ".join(f"({x}[{i}] - {y}[{i}]) * ({x}[{i}] - {y}[{i}])" for i in range(d)) or "0.0D"
    else:
        dist = f"aggregate(zip_with({x}, {y}, (p, q) -> (p - q) * (p - q)), 0.0D, (acc, v) -> acc + v)"
    return F.expr(
        f"CASE WHEN size({x}) = size({y}) THEN {dist} "
        f"ELSE raise_error('vectors of different lengths') END"
    )


def nearest_center_sql(features: str, centers: Sequence[Sequence[float]], columns: Sequence[str] | None = None) -> str:
    """SQL text of ``nearest_center`` (coordinates from ``columns`` when
    given)."""
    centers = [list(map(float, c)) for c in centers]
    if not centers:
        raise ValueError("at least one center is needed")
    k, d = len(centers), len(centers[0])
    if any(len(c) != d for c in centers):
        raise ValueError("centers differ in length")
    parts = [
        f"named_struct('sq_dist', {squared_distance_sql(features, c, columns)}, 'cluster', {j})"
        for j, c in enumerate(centers)
    ]
    nearest = parts[0] if k == 1 else "least(" + ", ".join(parts) + ")"
    if columns is not None:
        return nearest
    return f"CASE WHEN isnotnull({checked_vector_sql(features, d)}) THEN {nearest} END"


def nearest_center(features: str, centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(sq_dist DOUBLE, cluster INT)`` of the nearest center.

    Centers are numbered by position. Structs compare field by field, so the
    smallest squared distance wins and an exact tie goes to the lowest
    cluster number. Large center sets are scored in Arrow batches. A vector
    that is null, of another length or not finite fails the job either way.
    """
    if not unrolled(centers):
        from clusterframe.operators.wide import nearest_center_udf

        return nearest_center_udf(features, centers)
    return F.expr(nearest_center_sql(features, centers))


def coordinate_sums(features: str, d: int, prefix: str = "s") -> list[Column]:
    """``sum(features[i]) AS <prefix><i>`` for every coordinate."""
    f = ident(features)
    return [F.expr(f"sum({f}[{i}]) AS {prefix}{i}") for i in range(d)]
