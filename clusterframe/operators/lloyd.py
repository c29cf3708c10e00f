"""Lloyd's k-means from given starting centers, with two stopping rules.

* ``stop="cost"``: stop after the first round whose total cost differs from
  the previous round's by at most ``tol`` (the previous cost starts at
  infinity, so at least two rounds run);
* ``stop="shift"``: stop after the first round whose centers together moved
  at most ``tol`` (plain Euclidean distance, matched by cluster number).

Each round is one distributed scan of the persisted points and brings back
k x d sums. The points are persisted for the fit, unless they are already, and released;
if an executor is lost its partitions are recomputed from the short lineage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clusterframe.functions.vectors import checked_vector_sql, unrolled
from clusterframe.operators.caching import cached, is_cached
from clusterframe.operators.centers import center_shift
from clusterframe.operators.update import update_step
from clusterframe.operators.wide import packed


@dataclass
class LloydResult:
    """Final centers and the per-round history of a Lloyd fit."""

    centers: list[list[float]]
    rounds: int
    converged: bool
    history: list[dict] = field(default_factory=list)

    def history_table(self, spark: SparkSession) -> DataFrame:
        """``iteration, cost, cost_delta, shift, centers, converged`` per round.

        ``converged`` is true for a last round that met the stopping rule."""
        rows = [
            (h["iteration"], h["cost"], h["cost_delta"], h["shift"], h["centers"], self.converged and h is self.history[-1])
            for h in self.history
        ]
        return spark.createDataFrame(
            rows,
            "iteration INT, cost DOUBLE, cost_delta DOUBLE, shift DOUBLE, "
            "centers ARRAY<ARRAY<DOUBLE>>, converged BOOLEAN",
        )


def coordinate_columns(points: DataFrame, d: int, features: str = "features") -> tuple[DataFrame, list[str]]:
    """The vectors as one double column per coordinate, and the columns' names.

    A cache stores these as primitive columns, scanned without decoding an
    array per row.
    """
    columns = [f"_x{i}" for i in range(d)]
    checked = points.selectExpr(f"{checked_vector_sql(features, d)} AS _f")
    return checked.selectExpr(*[f"_f[{i}] AS _x{i}" for i in range(d)]), columns


def lloyd(
    points: DataFrame,
    init: Sequence[Sequence[float]],
    stop: str = "cost",
    tol: float | None = None,
    max_iter: int = 100,
    features: str = "features",
    fixed_rounds: int | None = None,
    columns: list[str] | None = None,
) -> LloydResult:
    """Run Lloyd rounds until the stopping rule or ``max_iter``.

    ``fixed_rounds`` runs exactly that many rounds instead. Each round
    assigns to the current centers, records the cost of that assignment and
    moves every center to the mean of its members (a center without members
    stays). Without starting centers there is nothing to run. ``columns``
    name one double column per coordinate if ``points`` has these instead of
    vectors (small center sets only).
    """
    if stop not in ("cost", "shift"):
        raise ValueError("stop must be 'cost' or 'shift'")
    if tol is None:
        tol = 0.1 if stop == "cost" else 1e-7
    centers = [list(map(float, c)) for c in init]
    if not centers:
        return LloydResult([], 0, True)
    data, blocks = points, False
    if columns is None and not is_cached(points):
        if unrolled(centers):
            data, blocks = packed(*coordinate_columns(points, len(centers[0]), features)), True
        else:
            data = points.select(features)
    history: list[dict] = []
    previous = math.inf
    converged = False
    rounds = 0
    limit = fixed_rounds if fixed_rounds is not None else max_iter
    with cached(data):
        for r in range(1, limit + 1):
            step = update_step(data, centers, features, columns, blocks)
            shift = center_shift(centers, step.centers)
            cost = step.cost
            delta = abs(cost - previous) if math.isfinite(previous) else None
            history.append(
                {
                    "iteration": r,
                    "cost": cost,
                    "cost_delta": delta,
                    "shift": shift,
                    "centers": step.centers,
                }
            )
            centers = step.centers
            rounds = r
            if fixed_rounds is None:
                if stop == "cost" and abs(cost - previous) <= tol:
                    converged = True
                    break
                if stop == "shift" and shift <= tol:
                    converged = True
                    break
            previous = cost
    return LloydResult(centers, rounds, converged, history)
