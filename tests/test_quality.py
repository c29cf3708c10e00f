"""Quarantine counts add up: valid plus set-aside rows equal the input."""

from clusterframe.operators import ratings as R
from clusterframe.plans import points as P
from clusterframe.plans.quality import quarantine_summary
from clusterframe.sources.tables import file_lines, load_table


def test_counts_add_up(spark, odd):
    summary = {}
    for r in quarantine_summary(spark, odd).collect():
        summary.setdefault(r["source"], {})[r["reason"]] = r["n"]
    lines = file_lines(spark, odd, "points.tsv").count()
    assert P.parse_point_lines(spark, odd).count() + sum(summary.get("points.tsv", {}).values()) == lines
    feed = load_table(spark, odd, "ratings")
    assert R.usable(feed).count() + sum(summary.get("ratings", {}).values()) == feed.count()
    coords = file_lines(spark, odd, "coords.csv").count()
    assert P.parse_coordinate_points(spark, odd).count() + sum(summary.get("coords.csv", {}).values()) == coords
