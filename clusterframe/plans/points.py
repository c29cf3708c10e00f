"""Jobs over the numeric text files kept in the ``raw_lines`` table.

``points.tsv`` holds 8 tab-separated decimals per line, ``scores.txt`` three
space-separated team scores, ``coords.csv`` named 2-D coordinates and the
two spend files comma-separated spend figures with header lines. Each job
parses its file, quarantines bad lines and runs one clustering step or
report on the valid vectors.

The "test centers" of a points job are the vectors of the six valid lines
with the smallest line ids, numbered 0 to 5 in line order: a deterministic
start that any reader of the file can reproduce.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.operators.assign import assign
from clusterframe.operators.centers import (
    center_shift_table,
    centers_table,
    first_points,
    sample_centers as draw_centers,
)
from clusterframe.operators.costs import (
    cluster_sizes_and_costs as sizes_and_costs,
    distance_quantiles,
    sampled_wcss as sampled_cost,
    wcss as cost_table,
)
from clusterframe.operators.kmeans import kmeans, kmeans_best_of, sweep_k
from clusterframe.operators.lloyd import LloydResult, lloyd
from clusterframe.operators.outliers import outlier_points as find_outliers
from clusterframe.operators.ranking import top_per_cluster as top_members
from clusterframe.operators.scaling import fit_scaler, scaled
from clusterframe.operators.silhouette import silhouette_by_cluster as separation
from clusterframe.operators.split import holdout_split as split_folds
from clusterframe.operators.stability import stability
from clusterframe.operators.stats import column_stats as dim_stats
from clusterframe.operators.update import update_centers as update_table
from clusterframe.session import new_run_dir
from clusterframe.sources.sinks import read_assignments, write_assignments as write_labelled, write_points as write_plain
from clusterframe.sources.tables import file_lines
from clusterframe.sources.vectors import (
    Parsed,
    parse_coordinate_points as parse_coords,
    parse_csv_vectors as parse_csv,
    parse_point_lines as parse_points,
)

POINTS_FILE = "points.tsv"
POINTS_DIM = 8
SCORES_FILE = "scores.txt"
SCORES_DIM = 3
COORDS_FILE = "coords.csv"
SPEND_FILES = ("spend_train.csv", "spend_test.csv")
SPEND_DIM = 8
DEFAULT_SEED = 42
N_TEST_CENTERS = 6


def points(spark: SparkSession, data_dir: str) -> Parsed:
    """Valid and quarantined lines of ``points.tsv``."""
    return parse_points(file_lines(spark, data_dir, POINTS_FILE), "\t", POINTS_DIM)


def test_centers(valid: DataFrame) -> list[list[float]]:
    """Vectors of the six valid lines with the smallest line ids."""
    return first_points(valid, N_TEST_CENTERS)


def assigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points labelled with their nearest test center."""
    valid = points(spark, data_dir).valid
    return assign(valid, test_centers(valid))


# ---------------------------------------------------------------- parsing

def parse_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vectors of ``points.tsv``: ``line_id, features``."""
    return points(spark, data_dir).valid


def parse_csv_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend files as vectors: ``line_id, file, features, length``."""
    lines = (
        spark.read.parquet(f"{data_dir.rstrip('/')}/raw_lines.parquet")
        .where(F.col("file").isin(*SPEND_FILES))
        .select("line_id", "file", "line")
    )
    parsed, _headers = parse_csv(lines, "Channel")
    return parsed.valid


def parse_coordinate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields 1 and 2 of ``coords.csv`` as 2-D points: ``line_id, features``."""
    return parse_coords(file_lines(spark, data_dir, COORDS_FILE)).valid


# ----------------------------------------------------- scoring and costs

def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest test center: ``line_id, cluster, sq_dist``."""
    return assigned_points(spark, data_dir).select("line_id", "cluster", "sq_dist")


def wcss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the valid points against the test centers: ``wcss, n``."""
    valid = points(spark, data_dir).valid
    centers = test_centers(valid)
    if not centers:
        return spark.createDataFrame([(0.0, 0)], "wcss DOUBLE, n BIGINT")
    return cost_table(valid, centers)


def cluster_sizes_and_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, cost and largest distance of each test-center cluster."""
    valid = points(spark, data_dir).valid
    centers = test_centers(valid)
    return sizes_and_costs(spark, assign(valid, centers), len(centers))


def center_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far one update moves the test centers: ``shift, n_centers``."""
    valid = points(spark, data_dir).valid
    start = test_centers(valid)
    old = centers_table(spark, start)
    new = update_table(spark, valid, start).select("cluster", "center")
    return center_shift_table(old, new)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance of each dimension of the valid points."""
    return dim_stats(points(spark, data_dir).valid, POINTS_DIM)


def top_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 points nearest each test center."""
    ranked = top_members(assigned_points(spark, data_dir), "line_id", 20)
    return ranked.select("cluster", "rank", "line_id", "sq_dist")


def sample_centers(spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED) -> DataFrame:
    """k distinct valid vectors drawn by the seed: ``cluster, center``."""
    return draw_centers(points(spark, data_dir).valid, k, seed)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """60/40 fold of every valid point: ``line_id, fold``."""
    valid = points(spark, data_dir).valid
    return split_folds(valid, "line_id", (0.6, 0.4), seed).select("line_id", "fold")


def sampled_wcss(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cost estimate from a seeded 10% sample: ``wcss_est, n_sampled``."""
    valid = points(spark, data_dir).valid
    return sampled_cost(valid, test_centers(valid), fraction, seed)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the squared distance per cluster."""
    return distance_quantiles(assigned_points(spark, data_dir))


# ----------------------------------------------------------- Lloyd fits

def _lloyd_report(spark: SparkSession, valid: DataFrame, result, path: str) -> DataFrame:
    """Final centers with sizes; the history is kept at ``<path>-history``."""
    keep_report(path, history=result.history_table(spark))
    sizes = sizes_and_costs(spark, assign(valid, result.centers), len(result.centers))
    meta = spark.createDataFrame(
        [(j, c, result.rounds, result.converged) for j, c in enumerate(result.centers)],
        "cluster INT, center ARRAY<DOUBLE>, rounds INT, converged BOOLEAN",
    )
    return meta.join(sizes.select("cluster", "size"), "cluster").select(
        "cluster", "center", "size", "rounds", "converged"
    )


def cost_stop_fit(valid: DataFrame) -> LloydResult:
    """Lloyd from the test centers until the cost changes by at most 0.1."""
    return lloyd(valid, test_centers(valid), stop="cost", tol=0.1, max_iter=100)


def lloyd_cost_stop(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Final centers of ``cost_stop_fit``: ``cluster, center, size, rounds, converged``.

    Cost, cost change, shift and centers of every round are kept at
    ``<path>-history`` (default: in the work folder)."""
    valid = points(spark, data_dir).valid
    return _lloyd_report(spark, valid, cost_stop_fit(valid), path or new_run_dir(spark, "lloyd_cost_stop"))


def lloyd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round of ``cost_stop_fit``: ``round, cost, cost_change, shift, centers``."""
    history = cost_stop_fit(points(spark, data_dir).valid).history_table(spark)
    return history.selectExpr("iteration AS round", "cost", "cost_delta AS cost_change", "shift", "centers")


def lloyd_shift_stop(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lloyd from the test centers until the centers move at most 1e-7.

    The history is kept as by ``lloyd_cost_stop``."""
    valid = points(spark, data_dir).valid
    result = lloyd(valid, test_centers(valid), stop="shift", tol=1e-7, max_iter=100)
    return _lloyd_report(spark, valid, result, path or new_run_dir(spark, "lloyd_shift_stop"))


def representative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three Lloyd rounds from the test centers, then the 20 points nearest
    each final center: ``cluster, rank, line_id, features, sq_dist``."""
    valid = points(spark, data_dir).valid
    result = lloyd(valid, test_centers(valid), fixed_rounds=3)
    ranked = top_members(assign(valid, result.centers), "line_id", 20)
    return ranked.select("cluster", "rank", "line_id", "features", "sq_dist")


def keep_report(path: str, mode: str = "error", **tables: DataFrame) -> None:
    """Write what a job reports beside its result, each table to ``<path>-<name>``."""
    for name, table in tables.items():
        table.write.mode(mode).parquet(f"{path}-{name}")


def kmeans_text_export(spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Lloyd k-means from k seeded random points, stopping on a cost change
    of at most 0.1, then export ``cluster<TAB>values`` text lines to a new
    folder ``path``. Keeps centers, history and quarantine beside it. Returns
    ``line_id, features, cluster``."""
    from clusterframe.plans.exports import cluster_and_export

    parsed = points(spark, data_dir)
    out = path or new_run_dir(spark, "kmeans_text_export")
    result = cluster_and_export(spark, parsed.valid, k, seed, out)
    keep_report(out, centers=result.centers, history=result.fit.history_table(spark), quarantine=parsed.quarantine)
    return result.labelled


def kmeans_2d_columns(spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED, path: str | None = None, mode: str = "error") -> DataFrame:
    """Cluster the (x, y) points of ``coords.csv`` until the centers stop
    moving; export the points as text to the folder ``path``. An existing
    folder is replaced only with ``mode="overwrite"``. Keeps history and
    quarantine beside it. Returns ``cluster, center, size``."""
    from clusterframe.plans.exports import cluster_columns

    parsed = parse_coords(file_lines(spark, data_dir, COORDS_FILE))
    out = path or new_run_dir(spark, "kmeans_2d_columns")
    result = cluster_columns(spark, parsed.valid, k, seed, out, mode)
    keep_report(out, mode, history=result.fit.history_table(spark), quarantine=parsed.quarantine)
    return result.centers


# ---------------------------------------------------------- k-means fits

def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 6, max_iter: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded k-means fit of the valid points: ``cluster, center, size``."""
    valid = points(spark, data_dir).valid
    centers = kmeans(valid, k, max_iter, seed)
    sizes = sizes_and_costs(spark, assign(valid, centers), len(centers))
    return centers_table(spark, centers).join(sizes.select("cluster", "size"), "cluster")


def kmeans_best_of_runs(spark: SparkSession, data_dir: str, k: int = 6, max_iter: int = 10, runs: int = 3, seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Costs of three seeded restarts and which one is kept:
    ``run, wcss, chosen``. The kept run's centers, the model, are written to
    ``<path>-centers`` (default: in the work folder)."""
    best = kmeans_best_of(points(spark, data_dir).valid, k, max_iter, runs, seed)
    keep_report(path or new_run_dir(spark, "kmeans_best_of_runs"), centers=centers_table(spark, best.centers))
    rows = [(r, best.costs[r], r == best.chosen) for r in range(runs)]
    return spark.createDataFrame(rows, "run INT, wcss DOUBLE, chosen BOOLEAN")


def sweep_k_points(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out cost for k in 2, 3, 4, 5, 10, 20:
    ``k, test_wcss, n_train, n_test``. All 18 models (6 k x 3 restarts)
    are fitted together, one scan of the training fold per iteration."""
    rows = sweep_k(points(spark, data_dir).valid, "line_id", seed=seed, trainer="together")
    return spark.createDataFrame(
        [(r["k"], r["test_wcss"], r["n_train"], r["n_test"]) for r in rows],
        "k INT, test_wcss DOUBLE, n_train BIGINT, n_test BIGINT",
    )


def cluster_stability(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether three fits with different seeds group the points alike, for k in 2, 3, 4, 5, 10, 20:
    ``k, run_a, run_b, pairs_a, pairs_b, pairs_both, agreement``."""
    rows = stability(points(spark, data_dir).valid, (2, 3, 4, 5, 10, 20), seed=seed)
    return spark.createDataFrame(rows, "k INT, run_a INT, run_b INT, pairs_a BIGINT, pairs_b BIGINT, pairs_both BIGINT, agreement DOUBLE")


@dataclass
class FitReport:
    """A fitted model with its labelled rows and training cost."""

    labels: DataFrame
    centers: DataFrame
    wcss: float


def probe_report(spark: SparkSession, valid: DataFrame, probes: DataFrame, k: int = 6, max_iter: int = 20, seed: int = DEFAULT_SEED) -> FitReport:
    """Fit k-means on ``valid`` points and label the probe vectors
    (``probe_id, features``); the report carries the fitted centers and the
    training cost (summed squared distance to the nearest center)."""
    centers = kmeans(valid, k, max_iter, seed)
    train_wcss = float(cost_table(valid, centers).first()["wcss"])
    labels = assign(probes, centers).select(
        "probe_id", "features", "cluster", "sq_dist", F.lit(train_wcss).alias("train_wcss")
    )
    return FitReport(labels, centers_table(spark, centers), train_wcss)


def fit_and_probe(spark: SparkSession, parsed: Parsed, probes: DataFrame, k: int = 6, max_iter: int = 20, seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Probe labels and training cost:
    ``probe_id, features, cluster, sq_dist, train_wcss``.

    The fitted centers and the training lines that could not be used are kept
    at ``<path>-centers`` and ``<path>-quarantine`` (default: in the work folder)."""
    report = probe_report(spark, parsed.valid, probes, k, max_iter, seed)
    keep_report(path or new_run_dir(spark, "fit_and_probe"), centers=report.centers, quarantine=parsed.quarantine)
    return report.labels


def tier_rows(spark: SparkSession, valid: DataFrame, k: int = 3, max_iter: int = 50, seed: int = DEFAULT_SEED) -> FitReport:
    """Unscaled k-means tiers of score vectors: labels, centers and cost."""
    centers = kmeans(valid, k, max_iter, seed)
    labels = assign(valid, centers).select("line_id", "features", "cluster", "sq_dist")
    cost = float(cost_table(valid, centers).first()["wcss"])
    return FitReport(labels, centers_table(spark, centers), cost)


def team_tiers(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 50, seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Three unscaled tiers of team score lines:
    ``line_id, features, cluster, sq_dist``.

    Centers with the total cost, and the quarantine, are kept at ``<path>-centers``
    and ``<path>-quarantine`` (default: in the work folder)."""
    parsed = parse_points(file_lines(spark, data_dir, SCORES_FILE), " ", SCORES_DIM)
    fit = tier_rows(spark, parsed.valid, k, max_iter, seed)
    centers = fit.centers.withColumn("total_wcss", F.lit(fit.wcss))
    keep_report(path or new_run_dir(spark, "team_tiers"), centers=centers, quarantine=parsed.quarantine)
    return fit.labels


def _spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        spark.read.parquet(f"{data_dir.rstrip('/')}/raw_lines.parquet")
        .where(F.col("file").isin(*SPEND_FILES))
        .select("line_id", "file", "line")
    )


def spend_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid length-8 training and test spend vectors."""
    valid = parse_csv(_spend_lines(spark, data_dir), "Channel", SPEND_DIM)[0].valid
    train = valid.where(F.col("file") == SPEND_FILES[0]).select("line_id", "features")
    test = valid.where(F.col("file") == SPEND_FILES[1]).select("line_id", "features")
    return train, test


def spend_model(train: DataFrame, k: int, max_iter: int, seed: int) -> list[list[float]]:
    """The cheapest of three k-means runs on the training spend vectors."""
    return kmeans_best_of(train, k, max_iter, 3, seed).centers


@dataclass
class SpendScore:
    """The kept spend model, its restarts and the labelled test rows."""

    labels: DataFrame
    centers: DataFrame
    n_centers: int
    run_costs: list[float]
    quarantine: DataFrame


def score_spend(spark: SparkSession, lines: DataFrame, k: int = 4, max_iter: int = 20, seed: int = DEFAULT_SEED) -> SpendScore:
    """Parse both spend files (``line_id, file, line``), fit the cheapest of
    three runs on the training file and label every valid test line."""
    fixed, _headers = parse_csv(lines, "Channel", SPEND_DIM)
    train = fixed.valid.where(F.col("file") == SPEND_FILES[0]).select("line_id", "features")
    test = fixed.valid.where(F.col("file") == SPEND_FILES[1]).select("line_id", "features")
    best = kmeans_best_of(train, k, max_iter, 3, seed)
    labels = assign(test, best.centers).select("line_id", "features", "cluster")
    return SpendScore(labels, centers_table(spark, best.centers), len(best.centers), best.costs, fixed.quarantine)


def train_and_score(spark: SparkSession, data_dir: str, k: int = 4, max_iter: int = 20, seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Label every valid test spend line with the kept training model:
    ``line_id, features, cluster``.

    Its centers and the quarantine are kept at ``<path>-centers`` and
    ``<path>-quarantine`` (default: in the work folder)."""
    score = score_spend(spark, _spend_lines(spark, data_dir), k, max_iter, seed)
    keep_report(path or new_run_dir(spark, "train_and_score"), centers=score.centers, quarantine=score.quarantine)
    return score.labels


def spend_holdout_wcss(spark: SparkSession, data_dir: str, k: int = 4, max_iter: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test cost per center of the kept spend model:
    ``cluster, n_test, test_wcss``."""
    train, test = spend_vectors(spark, data_dir)
    centers = spend_model(train, k, max_iter, seed)
    out = sizes_and_costs(spark, assign(test, centers), len(centers))
    return out.select(
        "cluster", F.col("size").alias("n_test"), F.col("wcss").alias("test_wcss")
    )


# ------------------------------------------------- looking into clusters

def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the test-center clusters are separated: ``cluster, size, silhouette``."""
    return separation(spark, assigned_points(spark, data_dir))


def outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points farther from their test center than 99% of its cluster:
    ``line_id, cluster, features, sq_dist``."""
    return find_outliers(spark, assigned_points(spark, data_dir).select("line_id", "cluster", "features", "sq_dist"))


def standardize_spend_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend vectors of both files on the scale of the training file:
    ``line_id, file, features``. Without training vectors there are no rows."""
    valid = parse_csv(_spend_lines(spark, data_dir), "Channel", SPEND_DIM)[0].valid
    scaler = fit_scaler(valid.where(F.col("file") == SPEND_FILES[0]), SPEND_DIM)
    if not scaler:
        return valid.select("line_id", "file", "features").where("false")
    return valid.select("line_id", "file", scaled(scaler).alias("features"))


def fitted_centers_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Models behind the probe labels, team tiers and spend segments:
    ``model, cluster, center, size, wcss, train_wcss``. Sizes and costs are
    those of each job's training lines."""
    teams = parse_points(file_lines(spark, data_dir, SCORES_FILE), " ", SCORES_DIM).valid
    valid, (spend, _test) = points(spark, data_dir).valid, spend_vectors(spark, data_dir)
    models = {
        "fit_and_probe": (valid, kmeans(valid, 6, 20, seed)),
        "team_tiers": (teams, kmeans(teams, 3, 50, seed)),
        "train_and_score": (spend, spend_model(spend, 4, 20, seed)),
    }
    rows = []
    for name, (lines, centers) in models.items():
        sizes = {r["cluster"]: r for r in sizes_and_costs(spark, assign(lines, centers), len(centers)).collect()}
        total = sum(r["wcss"] for r in sizes.values())
        rows += [(name, j, c, sizes[j]["size"], sizes[j]["wcss"], total) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, "model STRING, cluster INT, center ARRAY<DOUBLE>, size BIGINT, wcss DOUBLE, train_wcss DOUBLE")


# --------------------------------------------------------------- sinks

def write_assignments(spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "error") -> DataFrame:
    """Write the nearest-center labels as ``cluster<TAB>coordinates`` lines
    and read the folder back: ``cluster, features``."""
    labelled = assigned_points(spark, data_dir).select("cluster", "features")
    out = path or new_run_dir(spark, "write_assignments")
    write_labelled(labelled, out, mode)
    return read_assignments(spark, out)


def write_points(spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "error", single_file: bool = False) -> DataFrame:
    """Write the valid points of ``coords.csv`` as tab-separated lines without
    labels and read them back: ``features``."""
    from clusterframe.sources.sinks import read_points

    valid = parse_coordinate_points(spark, data_dir).select("features")
    out = path or new_run_dir(spark, "write_points")
    write_plain(valid, out, mode, single_file)
    return read_points(spark, out)


# ------------------------------------------ SQL statements (DuckDB)
# Plain SQL statements of what the deterministic point jobs return, over the
# raw tables registered as views. The tests compare the jobs with them.

_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sq_sql(a: str, b: str, d: int) -> str:
    return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, d + 1))


VALID_POINTS_SQL = f"""
WITH src AS (
  SELECT line_id, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS body
  FROM raw_lines WHERE file = 'points.tsv'
), f AS (
  SELECT line_id, string_split(body, chr(9)) AS fields FROM src WHERE body <> ''
)
SELECT line_id, list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS features
FROM f
WHERE len(fields) = {POINTS_DIM}
  AND list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '{_DECIMAL_RE}')))
  AND list_bool_and(list_transform(fields, lambda x: isfinite(TRY_CAST(x AS DOUBLE))))
"""

_NEAREST_CTES = f"""
WITH valid AS ({VALID_POINTS_SQL}),
centers AS (
  SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS cluster, features AS center
  FROM (SELECT * FROM valid ORDER BY line_id LIMIT {N_TEST_CENTERS})
),
dist AS (
  SELECT v.line_id, v.features, c.cluster, {_sq_sql('v.features', 'c.center', POINTS_DIM)} AS sq_dist
  FROM valid v, centers c
),
nearest AS (
  SELECT line_id, features, cluster, sq_dist FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY sq_dist, cluster) AS rn FROM dist
  ) WHERE rn = 1
)
"""

PARSE_POINT_LINES_SQL = VALID_POINTS_SQL

NEAREST_CENTER_SQL = _NEAREST_CTES + "SELECT line_id, cluster, sq_dist FROM nearest"

WCSS_SQL = _NEAREST_CTES + "SELECT coalesce(sum(sq_dist), 0.0) AS wcss, count(*) AS n FROM nearest"

CLUSTER_SIZES_AND_COSTS_SQL = _NEAREST_CTES + """
SELECT c.cluster, count(n.line_id) AS size, coalesce(sum(n.sq_dist), 0.0) AS wcss, max(n.sq_dist) AS max_sq_dist
FROM centers c LEFT JOIN nearest n ON n.cluster = c.cluster
GROUP BY c.cluster
"""

TOP_PER_CLUSTER_SQL = _NEAREST_CTES + """
SELECT cluster, CAST(rank AS INTEGER) AS rank, line_id, sq_dist FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY sq_dist, line_id) AS rank FROM nearest
) WHERE rank <= 20
"""

WRITE_ASSIGNMENTS_SQL = _NEAREST_CTES + "SELECT cluster, features FROM nearest"

COLUMN_STATS_SQL = f"""
WITH valid AS ({VALID_POINTS_SQL}),
cells AS (
  SELECT CAST(i - 1 AS INTEGER) AS dim, features[i] AS x
  FROM valid, range(1, {POINTS_DIM} + 1) t(i)
)
SELECT dim, avg(x) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(x) END AS variance,
       count(*) AS n
FROM cells GROUP BY dim
"""

_UPDATE_CTES = _NEAREST_CTES + f""",
moved AS (
  SELECT c.cluster,
         CASE WHEN count(n.line_id) = 0 THEN c.center
              ELSE [{", ".join(f"avg(n.features[{i}])" for i in range(1, POINTS_DIM + 1))}] END AS center,
         count(n.line_id) AS size,
         coalesce(sum(n.sq_dist), 0.0) AS cost
  FROM centers c LEFT JOIN nearest n ON n.cluster = c.cluster
  GROUP BY c.cluster, c.center
)
"""

CENTER_SHIFT_SQL = _UPDATE_CTES + f"""
SELECT coalesce(sum(sqrt({_sq_sql('o.center', 'm.center', POINTS_DIM)})), 0.0) AS shift,
       count(*) AS n_centers
FROM centers o JOIN moved m ON o.cluster = m.cluster
"""


def _three_rounds_sql() -> str:
    """Three assign-and-update rounds from the test centers, unrolled."""
    parts = [f"WITH valid AS ({VALID_POINTS_SQL}),"]
    parts.append(
        f"c0 AS (SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS cluster, features AS center "
        f"FROM (SELECT * FROM valid ORDER BY line_id LIMIT {N_TEST_CENTERS})),"
    )
    means = ", ".join(f"avg(n.features[{i}])" for i in range(1, POINTS_DIM + 1))
    for r in range(1, 4):
        prev = f"c{r - 1}"
        parts.append(
            f"n{r} AS (SELECT line_id, features, cluster FROM ("
            f"SELECT v.line_id, v.features, c.cluster, row_number() OVER (PARTITION BY v.line_id "
            f"ORDER BY {_sq_sql('v.features', 'c.center', POINTS_DIM)}, c.cluster) AS rn "
            f"FROM valid v, {prev} c) WHERE rn = 1),"
        )
        parts.append(
            f"c{r} AS (SELECT c.cluster, CASE WHEN count(n.line_id) = 0 THEN c.center ELSE [{means}] END AS center "
            f"FROM {prev} c LEFT JOIN n{r} n ON n.cluster = c.cluster GROUP BY c.cluster, c.center),"
        )
    parts.append(
        f"final AS (SELECT line_id, features, cluster, sq_dist FROM ("
        f"SELECT v.line_id, v.features, c.cluster, {_sq_sql('v.features', 'c.center', POINTS_DIM)} AS sq_dist, "
        f"row_number() OVER (PARTITION BY v.line_id ORDER BY {_sq_sql('v.features', 'c.center', POINTS_DIM)}, c.cluster) AS rn "
        f"FROM valid v, c3 c) WHERE rn = 1)"
    )
    parts.append(
        "SELECT cluster, CAST(rank AS INTEGER) AS rank, line_id, features, sq_dist FROM ("
        "SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY sq_dist, line_id) AS rank FROM final"
        ") WHERE rank <= 20"
    )
    return "\n".join(parts)


REPRESENTATIVE_POINTS_SQL = _three_rounds_sql()

PARSE_COORDINATE_POINTS_SQL = f"""
WITH f AS (
  SELECT line_id, string_split(line, ',') AS fields FROM raw_lines WHERE file = 'coords.csv'
), xy AS (
  SELECT line_id,
         regexp_replace(fields[2], '^\\s+|\\s+$', '', 'g') AS x,
         regexp_replace(fields[3], '^\\s+|\\s+$', '', 'g') AS y
  FROM f WHERE len(fields) >= 3
)
SELECT line_id, [CAST(x AS DOUBLE), CAST(y AS DOUBLE)] AS features FROM xy
WHERE regexp_full_match(x, '{_DECIMAL_RE}') AND regexp_full_match(y, '{_DECIMAL_RE}')
  AND isfinite(TRY_CAST(x AS DOUBLE)) AND isfinite(TRY_CAST(y AS DOUBLE))
"""

WRITE_POINTS_SQL = f"SELECT features FROM ({PARSE_COORDINATE_POINTS_SQL})"

PARSE_CSV_VECTORS_SQL = f"""
WITH f AS (
  SELECT line_id, file,
         list_filter(list_transform(string_split(line, ','),
                                    lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                     lambda x: x <> '') AS fields
  FROM raw_lines
  WHERE file IN ('spend_train.csv', 'spend_test.csv') AND NOT contains(line, 'Channel')
)
SELECT line_id, file, list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS features,
       CAST(len(fields) AS INTEGER) AS length
FROM f
WHERE len(fields) > 0
  AND list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '{_DECIMAL_RE}')))
  AND list_bool_and(list_transform(fields, lambda x: isfinite(TRY_CAST(x AS DOUBLE))))
"""
