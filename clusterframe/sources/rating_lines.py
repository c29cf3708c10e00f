"""Parsing tab-separated rating log lines.

A rating log line holds user id, item id and rating in its first three
tab-separated fields; later fields (such as a timestamp) are ignored. Lines
with fewer than three fields, or an empty or unreadable one of the three,
are quarantined. Repeated lines are kept: each is a rating event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clusterframe.sources.vectors import Parsed

_FIELDS = "split(line, '\\t', -1)"


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """``line_id, line`` rows to ``user_id BIGINT, item_id BIGINT,
    rating DOUBLE``; bad lines go to the quarantine with a reason."""
    parsed = lines.selectExpr("line_id", "line", f"{_FIELDS} AS f").selectExpr(
        "line_id",
        "line",
        "f",
        "try_cast(get(f, 0) AS BIGINT) AS user_id",
        "try_cast(get(f, 1) AS BIGINT) AS item_id",
        "try_cast(get(f, 2) AS DOUBLE) AS rating",
    ).selectExpr(
        "line_id",
        "line",
        "user_id",
        "item_id",
        "rating",
        "CASE WHEN line IS NULL OR size(f) < 3 THEN 'fewer than three fields' "
        "WHEN get(f, 0) = '' OR get(f, 1) = '' OR get(f, 2) = '' THEN 'empty field' "
        "WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'unreadable field' END AS reason",
    )
    valid = parsed.where("reason IS NULL").select("user_id", "item_id", "rating")
    quarantine = parsed.where("reason IS NOT NULL").select("line_id", "line", "reason")
    return Parsed(valid, quarantine)
