"""Readers of delimited text files agree with the table-based parsers and
with the original rows."""
from clusterframe.plans import people as PP
from clusterframe.plans import points as P
from clusterframe.operators.kmeans import kmeans_best_of
from clusterframe.sources.tables import file_lines, load_table
from clusterframe.sources.text import drop_lines, read_ages, read_ratings, read_vectors


def write_lines(df, path):
    df.select("line").coalesce(1).write.text(path)


def test_vector_file_matches_table_parse(spark, sf001, scratch):
    write_lines(file_lines(spark, sf001, "points.tsv").orderBy("line_id"), scratch + "/points")
    got = sorted(tuple(r["features"]) for r in read_vectors(spark, scratch + "/points").valid.collect())
    want = sorted(tuple(r["features"]) for r in P.parse_point_lines(spark, sf001).collect())
    assert got == want


def test_age_and_rating_files(spark, sf001, scratch):
    ages = load_table(spark, sf001, "ages").where("age IS NOT NULL")
    ages.selectExpr("concat_ws(' ', CAST(person_id AS STRING), CAST(age AS STRING)) AS line").write.text(scratch + "/ages")
    assert sorted(tuple(r) for r in read_ages(spark, scratch + "/ages").collect()) == sorted(tuple(r) for r in ages.collect())
    total = PP.average_age_file(spark, scratch + "/ages").first()
    assert total["n"] == ages.count()
    feed = load_table(spark, sf001, "ratings").where("item_id IS NOT NULL AND rating IS NOT NULL")
    feed.selectExpr(
        "concat_ws('\\t', CAST(user_id AS STRING), CAST(item_id AS STRING), CAST(rating AS STRING), "
        "CAST(unix_seconds(rated_at) AS STRING)) AS line"
    ).write.text(scratch + "/log")
    parsed = read_ratings(spark, scratch + "/log")
    assert parsed.valid.count() == feed.count() and parsed.quarantine.count() == 0


def test_drop_lines(spark):
    lines = spark.createDataFrame([(0, "Channel,a"), (1, ""), (2, "1,2"), (3, None)], "line_id BIGINT, line STRING")
    assert [r["line_id"] for r in drop_lines(lines, "Channel", empty=True).collect()] == [2]


def test_lloyd_trainer_restarts(spark, sf001):
    valid = P.points(spark, sf001).valid
    best = kmeans_best_of(valid, 4, 20, 2, seed=3, trainer="lloyd")
    assert len(best.centers) == 4 and best.costs[best.chosen] == min(best.costs)
