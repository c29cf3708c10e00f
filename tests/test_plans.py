"""Physical plan shapes: scoring needs no shuffle and no Python, top-k is a
bounded per-partition limit, and file filters reach the Parquet scan."""

from clusterframe.operators.assign import assign
from clusterframe.plans import points as P


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_is_narrow(spark, sf001):
    valid = P.points(spark, sf001).valid
    text = plan(assign(valid, [[0.0] * 8, [1.0] * 8]))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "PushedFilters: [IsNotNull(file), EqualTo(file,points.tsv)]" in text


def _exchanges_are_combined(text):
    lines = [line.strip(" :+-*()0123456789") for line in text.split("\n")]
    for i, line in enumerate(lines):
        if line.startswith("Exchange hashpartitioning"):
            below = next(x for x in lines[i + 1:] if x)
            assert "HashAggregate" in below, below


def test_rating_reductions_combine_before_shuffles(spark, sf001):
    from clusterframe.operators import ratings as R
    from clusterframe.sources.tables import load_table

    feed = load_table(spark, sf001, "ratings")
    for df in (R.latest(R.usable(feed)), R.ingest(feed)):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            _exchanges_are_combined(plan(df))
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_merged_ratings_are_read_with_one_shuffle(spark, sf001, scratch):
    from clusterframe.plans.ratings import merge_into
    from clusterframe.sources.tables import load_table

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(merge_into(spark, scratch + "/current", load_table(spark, sf001, "ratings")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1


def test_merging_a_batch_shuffles_nothing(spark, scratch):
    from clusterframe.plans.ratings import merge_into

    # Made-up ratings: 500 copies of each pair and time, rated 0 to 4.
    batch = spark.range(5000).selectExpr("id % 2 AS user_id", "id % 10 AS item_id", "double(id % 5) AS rating", "timestamp_seconds(id % 10) AS rated_at")
    shuffles = spark.sparkContext._jsc.sc().newShuffleId()
    merged = merge_into(spark, scratch + "/current", batch)
    assert spark.sparkContext._jsc.sc().newShuffleId() == shuffles + 1
    # Four tasks read the rows: one copy from each may stay.
    assert spark.read.parquet(scratch + "/current").count() <= 40
    assert sorted(tuple(r)[:3] for r in merged.collect()) == sorted((i % 2, i, float(i % 5)) for i in range(10))
