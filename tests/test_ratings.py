"""Rating-feed rules on small made-up feeds: usable rows, copies, the
current-rating rule, merges in any split and order, and atomic commits."""

import datetime as dt

import pytest

from clusterframe.operators import ratings as R
from clusterframe.plans.ratings import merge_into
from clusterframe.sources import versioned

SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"


def t(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


FEED = [
    (1, 10, 4.0, t(1)),
    (1, 10, 4.0, t(1)),        # re-sent copy
    (1, 10, 2.0, t(5)),        # re-rating, later
    (1, 10, 5.0, t(3)),        # late row, older than the re-rating
    (2, 10, 3.0, t(2)),
    (2, 10, 4.5, t(2)),        # same time, higher rating wins
    (3, 11, None, t(1)),       # no rating
    (3, None, 1.0, t(1)),      # no item
    (4, 12, float("nan"), t(1)),
    (5, 99, 1.0, t(7)),
]


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(FEED, SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_usable_and_quarantine(feed):
    assert R.usable(feed).count() == 7
    reasons = sorted(r["reason"] for r in R.quarantine(feed).collect())
    assert reasons == ["missing item_id", "missing rating", "rating not finite"]


def test_ingest_collapses_exact_copies_only(feed):
    out = rows(R.ingest(feed))
    assert len(out) == 6
    assert (1, 10, 5.0, t(3)) in out and (1, 10, 2.0, t(5)) in out


def test_latest_rule(feed):
    out = {(r[0], r[1]): (r[2], r[3]) for r in rows(R.latest(R.usable(feed)))}
    assert out == {(1, 10): (2.0, t(5)), (2, 10): (4.5, t(2)), (5, 99): (1.0, t(7))}


def test_merge_is_order_and_split_free(spark, feed):
    usable = R.usable(feed)
    everything = rows(R.latest(usable))
    early = usable.where("rated_at < TIMESTAMP '2025-01-03 00:00:00'")
    late = usable.where("rated_at >= TIMESTAMP '2025-01-03 00:00:00'")
    target = R.latest(early)
    assert rows(R.merge_latest(target, usable)) == everything
    assert rows(R.merge_latest(R.merge_latest(R.latest(late), early), early)) == everything
    merged = R.merge_latest(target, usable)
    assert rows(R.merge_latest(merged, usable)) == everything


def test_versioned_commits(spark, feed, scratch):
    root = scratch + "/table"
    assert not versioned.exists(spark, root)
    with pytest.raises(FileNotFoundError):
        versioned.read(spark, root)
    assert versioned.commit(spark, R.ingest(feed), root) == 1
    first = rows(versioned.read(spark, root))
    assert versioned.commit(spark, R.ingest(feed), root) == 2
    assert rows(versioned.read(spark, root)) == first
    versioned.commit(spark, R.latest(R.usable(feed)), root)
    assert len(rows(versioned.read(spark, root))) == 3


def test_merge_into_in_any_split_and_order(spark, feed, scratch):
    want = rows(R.latest(R.usable(feed)))
    early, late = feed.where("rated_at < TIMESTAMP '2025-01-03 00:00:00'"), feed.where("rated_at >= TIMESTAMP '2025-01-03 00:00:00'")
    for name, batches in {"replay": (early, feed, feed), "backwards": (late, early, feed.where("false"))}.items():
        for batch in batches:
            merged = merge_into(spark, f"{scratch}/{name}", batch)
        assert rows(merged) == want
    assert rows(merge_into(spark, scratch + "/none", feed.where("false"))) == []
