"""Feed quality: how many input rows each parser set aside, and why.

Every reader quarantines what it cannot use instead of failing or silently
dropping it. This job counts the quarantine of each source by reason, so a
team can watch the share of unusable lines and rows over time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clusterframe.operators import ratings as R
from clusterframe.plans import points as P
from clusterframe.session import new_run_dir
from clusterframe.sources.tables import file_lines, load_table
from clusterframe.sources.vectors import parse_coordinate_points, parse_csv_vectors, parse_point_lines


def _counted(source: str, quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(source).alias("source"), "reason", "n"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, reason, n``: rows set aside per input and reason."""
    parts = []
    points_lines = file_lines(spark, data_dir, P.POINTS_FILE)
    parts.append(_counted(P.POINTS_FILE, parse_point_lines(points_lines, "\t", P.POINTS_DIM).quarantine))
    scores = file_lines(spark, data_dir, P.SCORES_FILE)
    parts.append(_counted(P.SCORES_FILE, parse_point_lines(scores, " ", 3).quarantine))
    coords = file_lines(spark, data_dir, P.COORDS_FILE)
    parts.append(_counted(P.COORDS_FILE, parse_coordinate_points(coords).quarantine))
    spend = (
        load_table(spark, data_dir, "raw_lines")
        .where(F.col("file").isin(*P.SPEND_FILES))
        .select("line_id", "file", "line")
    )
    parsed, headers = parse_csv_vectors(spend, "Channel", P.SPEND_DIM)
    parts.append(_counted("spend files", parsed.quarantine))
    parts.append(
        headers.groupBy().agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("spend files").alias("source"), F.lit("header line").alias("reason"), "n"
        ).where("n > 0")
    )
    feed = load_table(spark, data_dir, "ratings")
    parts.append(_counted("ratings", R.quarantine(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lines that no clustering job can use, as they were sent: ``line_id, file, line, reason``.

    They are written to the new folder ``path`` (default: in the work folder)
    as Parquet. ``<path>-counts`` says for each file how many lines it has and
    how many of them are headers, rejected and used. Each file is read once:
    its filter reaches the Parquet scan, and its lines are counted on the way.
    """
    files = {
        P.POINTS_FILE: lambda lines: parse_point_lines(lines, "\t", P.POINTS_DIM),
        P.SCORES_FILE: lambda lines: parse_point_lines(lines, " ", P.SCORES_DIM),
        P.COORDS_FILE: parse_coordinate_points,
    } | {file: lambda lines: parse_csv_vectors(lines, "Channel", P.SPEND_DIM)[0] for file in P.SPEND_FILES}
    counts, parts = {}, []
    for file, parse in files.items():
        counts[file] = Observation(file)
        header = F.contains("line", F.lit("Channel")) if file in P.SPEND_FILES else F.lit(False)
        lines = file_lines(spark, data_dir, file).observe(counts[file], F.count("*").alias("lines"), F.count_if(header).alias("headers"))
        parts.append(parse(lines).quarantine.select("line_id", F.lit(file).alias("file"), "line", "reason"))
    path = path or new_run_dir(spark, "rejected_lines")
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    rejected = spark.read.parquet(path)
    bad = {r["file"]: r["count"] for r in rejected.groupBy("file").count().collect()}
    rows = [(f, o.get["lines"], o.get["headers"], bad.get(f, 0), o.get["lines"] - o.get["headers"] - bad.get(f, 0)) for f, o in counts.items()]
    spark.createDataFrame(rows, "file STRING, lines BIGINT, headers BIGINT, rejected BIGINT, used BIGINT").write.parquet(f"{path}-counts")
    return rejected


# ------------------------------------------ SQL statements (DuckDB)

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _separated_reasons_sql(file: str, sep_sql: str, d: int) -> str:
    return f"""
SELECT '{file}' AS source, reason FROM (
  SELECT CASE
    WHEN body = '' THEN 'blank'
    WHEN len(fields) <> {d} THEN 'field count'
    WHEN NOT list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '{_DECIMAL}'))) THEN 'not a number'
    WHEN NOT list_bool_and(list_transform(fields, lambda x: isfinite(TRY_CAST(x AS DOUBLE)))) THEN 'not finite'
  END AS reason
  FROM (
    SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS body,
           string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), {sep_sql}) AS fields
    FROM raw_lines WHERE file = '{file}'
  )
) WHERE reason IS NOT NULL
"""


QUARANTINE_SUMMARY_SQL = f"""
WITH reasons AS (
  {_separated_reasons_sql('points.tsv', 'chr(9)', 8)}
  UNION ALL
  {_separated_reasons_sql('scores.txt', "' '", 3)}
  UNION ALL
  SELECT 'coords.csv', reason FROM (
    SELECT CASE
      WHEN len(f) <= 2 THEN 'field count'
      WHEN NOT (regexp_full_match(regexp_replace(f[2], '^\\s+|\\s+$', '', 'g'), '{_DECIMAL}')
                AND regexp_full_match(regexp_replace(f[3], '^\\s+|\\s+$', '', 'g'), '{_DECIMAL}')
                AND isfinite(TRY_CAST(regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS DOUBLE))
                AND isfinite(TRY_CAST(regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS DOUBLE)))
        THEN 'not a finite number'
    END AS reason
    FROM (SELECT string_split(line, ',') AS f FROM raw_lines WHERE file = 'coords.csv')
  ) WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'spend files', reason FROM (
    SELECT CASE
      WHEN len(fields) = 0 THEN 'blank'
      WHEN NOT list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '{_DECIMAL}'))) THEN 'not a number'
      WHEN NOT list_bool_and(list_transform(fields, lambda x: isfinite(TRY_CAST(x AS DOUBLE)))) THEN 'not finite'
      WHEN len(fields) <> 8 THEN 'ragged'
    END AS reason
    FROM (
      SELECT list_filter(list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                         lambda x: x <> '') AS fields
      FROM raw_lines
      WHERE file IN ('spend_train.csv', 'spend_test.csv') AND NOT contains(line, 'Channel')
    )
  ) WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'spend files', 'header line' FROM raw_lines
  WHERE file IN ('spend_train.csv', 'spend_test.csv') AND contains(line, 'Channel')
  UNION ALL
  SELECT 'ratings', CASE
    WHEN user_id IS NULL THEN 'missing user_id'
    WHEN item_id IS NULL THEN 'missing item_id'
    WHEN rating IS NULL THEN 'missing rating'
    WHEN rated_at IS NULL THEN 'missing rated_at'
    ELSE 'rating not finite' END
  FROM ratings
  WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rated_at IS NULL OR NOT isfinite(rating)
)
SELECT source, reason, count(*) AS n FROM reasons GROUP BY source, reason
"""
