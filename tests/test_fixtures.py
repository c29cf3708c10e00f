"""Small hand-made inputs with known answers: parsing, Lloyd traces,
tie-breaking, empty clusters, exports, catalog decoding and totals."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterframe.operators.assign import assign
from clusterframe.operators.centers import center_shift, sample_centers
from clusterframe.operators.kmeans import kmeans, kmeans_best_of
from clusterframe.operators.lloyd import lloyd
from clusterframe.operators.update import update_step
from clusterframe.sources.sinks import read_assignments, write_assignments
from clusterframe.sources.vectors import parse_coordinate_points, parse_csv_vectors, parse_point_lines

# Made-up scores of twelve teams in three rounds: three loose groups, two repeated rows.
TEAM_SCORES = [
    "12 71 3", "14 69 2", "11 75 4", "12 71 3", "63 08 21", "60 11 19", "66 05 24", "63 08 21",
    "35 36 90", "31 40 88", "38 33 95", "36 38 91",
]


def plain_lloyd(x, centers, rounds):
    """Costs and center movements per round, and the last centers, in NumPy."""
    x, centers, costs, shifts = np.array(x), np.array(centers), [], []
    for _ in range(rounds):
        d = ((x[:, None] - centers[None]) ** 2).sum(axis=2)
        costs.append(d.min(axis=1).sum())
        moved = np.array([x[d.argmin(axis=1) == j].mean(axis=0) for j in range(len(centers))])
        shifts.append(np.sqrt(((moved - centers) ** 2).sum(axis=1)).sum())
        centers = moved
    return costs, shifts, centers


def lines_df(spark, lines, start=0):
    return spark.createDataFrame(
        [(start + i, line) for i, line in enumerate(lines)], "line_id BIGINT, line STRING"
    )


def vectors(df):
    return [list(r["features"]) for r in df.orderBy("line_id").collect()]


@pytest.fixture
def teams(spark):
    return parse_point_lines(lines_df(spark, TEAM_SCORES), " ", 3).valid


def test_lloyd_traces_reach_the_optimum(spark, teams):
    rows = vectors(teams)
    start = [rows[0], rows[1], rows[8]]
    by_cost = lloyd(teams, start, stop="cost", tol=0.1)
    costs, shifts, centers = plain_lloyd(rows, start, by_cost.rounds)
    assert by_cost.converged and by_cost.rounds >= 3
    assert np.allclose([h["cost"] for h in by_cost.history], costs)
    assert np.allclose([h["shift"] for h in by_cost.history], shifts)
    assert np.allclose(by_cost.centers, centers)
    by_shift = lloyd(teams, start, stop="shift", tol=1e-7)
    assert by_shift.converged and by_shift.history[-1]["shift"] <= 1e-7
    assert np.allclose(by_shift.centers, centers)


def test_lloyd_cost_never_rises(spark, teams):
    rows = vectors(teams)
    fit = lloyd(teams, [rows[2], rows[5], rows[10]], stop="cost", tol=0.0, max_iter=20)
    costs = [h["cost"] for h in fit.history]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_best_of_runs_is_cheapest(spark, teams):
    best = kmeans_best_of(teams, 3, max_iter=50, runs=3, seed=11)
    assert best.costs[best.chosen] == min(best.costs)
    assert best.chosen == min(i for i, c in enumerate(best.costs) if c == min(best.costs))
    centers = kmeans(teams, 3, 50, seed=5)
    labelled = assign(teams, centers).collect()
    for r in labelled:
        d = [sum((a - b) ** 2 for a, b in zip(r["features"], c)) for c in centers]
        assert r["sq_dist"] == pytest.approx(min(d))
        assert r["cluster"] == d.index(min(d))


def test_probe_vectors(spark):
    # Made-up training points around (1, 2, 3) and (20, 0, 5).
    train = parse_point_lines(lines_df(spark, ["1 2 3", "2 3 3", "0 1 3", "20 0 4", "20 0 6"]), " ", 3).valid
    fit = lloyd(train, [[1.0, 2.0, 3.0], [20.0, 0.0, 4.0]], stop="cost")
    assert fit.centers == [[1.0, 2.0, 3.0], [20.0, 0.0, 5.0]]
    probes = spark.createDataFrame(
        [(0, [18.0, 0.0, 5.0]), (1, [1.0, 2.0, 6.0])], "probe_id INT, features ARRAY<DOUBLE>"
    )
    labels = {r["probe_id"]: (r["cluster"], r["sq_dist"]) for r in assign(probes, fit.centers).collect()}
    assert labels == {0: (1, 4.0), 1: (0, 9.0)}


def test_tab_points_ties_empty_cluster_and_export(spark, scratch):
    pts = parse_point_lines(lines_df(spark, ["0\t0", "0\t2", "10\t0", "10\t2"]), "\t", 2).valid
    fit = lloyd(pts, [[0.0, 0.0], [10.0, 0.0]], stop="cost")
    assert [round(h["cost"], 6) for h in fit.history] == [8.0, 4.0, 4.0]
    assert [round(h["shift"], 6) for h in fit.history] == [2.0, 0.0, 0.0]
    assert fit.centers == [[0.0, 1.0], [10.0, 1.0]]
    assert lloyd(pts, [[0.0, 0.0], [10.0, 0.0]], stop="shift").rounds == 2
    probe = spark.createDataFrame([([5.0, 1.0],)], "features ARRAY<DOUBLE>")
    assert assign(probe, fit.centers).first()["cluster"] == 0
    step = update_step(pts, [[0.0, 0.0], [10.0, 0.0], [100.0, 100.0]])
    assert step.centers[2] == [100.0, 100.0] and step.sizes[2] == 0 and step.costs[2] == 0.0
    labelled = assign(pts, fit.centers)
    out = scratch + "/labels"
    write_assignments(labelled, out)
    text = sorted(r["value"] for r in spark.read.text(out).collect())
    assert text == ["0\t0.0\t0.0", "0\t0.0\t2.0", "1\t10.0\t0.0", "1\t10.0\t2.0"]
    back = sorted((r["cluster"], tuple(r["features"])) for r in read_assignments(spark, out).collect())
    assert back == [(0, (0.0, 0.0)), (0, (0.0, 2.0)), (1, (10.0, 0.0)), (1, (10.0, 2.0))]
    with pytest.raises(Exception):
        write_assignments(labelled, out)
    write_assignments(labelled, out, mode="overwrite")


def test_export_round_trips_awkward_doubles(spark, scratch):
    values = [[0.1, 1e-300], [-2.5e17, 123456.789012345], [5e-324, -0.0]]
    df = spark.createDataFrame([(0, v) for v in values], "cluster INT, features ARRAY<DOUBLE>")
    write_assignments(df, scratch + "/x")
    back = sorted(tuple(r["features"]) for r in read_assignments(spark, scratch + "/x").collect())
    assert back == sorted(tuple(v) for v in values)


def test_coordinate_columns(spark):
    parsed = parse_coordinate_points(
        lines_df(spark, ["a,0,0", "b,0,2", "c,10,0", "d,10,2,extra", "e,,1", '"x,y",1,2', "f,1"])
    )
    assert vectors(parsed.valid) == [[0.0, 0.0], [0.0, 2.0], [10.0, 0.0], [10.0, 2.0]]
    assert parsed.quarantine.count() == 3
    fit = lloyd(parsed.valid, [[0.0, 0.0], [10.0, 0.0]], stop="shift")
    assert fit.history[0]["centers"] == [[0.0, 1.0], [10.0, 1.0]]


def test_csv_vectors_headers_and_dropped_fields(spark):
    lines = lines_df(spark, ["Channel,A,B", "1, 20 ,300", "2,25,310,", "1,,300", "channel,a,b", "3,4,5\r", ""])
    parsed, headers = parse_csv_vectors(lines, "Channel")
    assert headers.count() == 1
    assert vectors(parsed.valid) == [[1.0, 20.0, 300.0], [2.0, 25.0, 310.0], [1.0, 300.0], [3.0, 4.0, 5.0]]
    reasons = {r["line"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {"channel,a,b": "not a number", "": "blank"}
    fixed, _ = parse_csv_vectors(lines, "Channel", 3)
    assert fixed.valid.count() == 3 and fixed.quarantine.count() == 3
    assert {r["line"] for r in fixed.quarantine.where("reason = 'ragged'").collect()} == {"1,,300"}


def test_point_line_quarantine_reasons(spark):
    lines = [
        " 1\t2\t3 ", "1\t2\t3\t", "1\tNaN\t3", "1\tinf\t3", "1\tn/a\t3", "1,5\t2\t3",
        "--\t2\t3", "1\t2", "1\t2\t3\t4", "", "1e400\t1\t1", "+1.5\t-.5\t2e3",
    ]
    parsed = parse_point_lines(lines_df(spark, lines), "\t", 3)
    assert vectors(parsed.valid) == [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [1.5, -0.5, 2000.0]]
    reasons = {r["line_id"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons[2] == "not a number" and reasons[3] == "not a number"
    assert reasons[7] == "field count" and reasons[9] == "blank" and reasons[10] == "not finite"
    assert parsed.valid.count() + parsed.quarantine.count() == len(lines)


def test_sample_centers_distinct_and_stable(spark, teams):
    a = sample_centers(teams, 3, seed=7).collect()
    b = sample_centers(teams.repartition(5), 3, seed=7).collect()
    assert [tuple(r["center"]) for r in a] == [tuple(r["center"]) for r in b]
    assert len({tuple(r["center"]) for r in a}) == 3
    assert sample_centers(teams, 50, seed=7).count() == 10


def test_center_shift_matches_by_position():
    assert center_shift([[0.0, 0.0], [1.0, 1.0]], [[3.0, 4.0], [1.0, 1.0]]) == 5.0
    assert math.isclose(center_shift([[1.0]], [[1.0]]), 0.0)


def test_sample_centers_equals_a_full_distinct_draw(spark):
    from clusterframe.functions.hashing import keyed_rank

    # Made-up points: one vector copied 300 times next to 600 others.
    rows = [([1.0, 2.0],)] * 300 + [([float(i), float(i % 7)],) for i in range(600)]
    df = spark.createDataFrame(rows, "features ARRAY<DOUBLE>").repartition(6)
    got = [tuple(r["center"]) for r in sample_centers(df, 10, seed=5).orderBy("cluster").collect()]
    full = (
        df.select(F.col("features").alias("center")).distinct()
        .withColumn("_t", F.col("center").cast("string"))
        .withColumn("_d", keyed_rank(5, "sample_centers", F.col("_t")))
        .orderBy("_d", "_t").limit(10).collect()
    )
    assert got == [tuple(r["center"]) for r in full]
    assert len(set(got)) == 10
