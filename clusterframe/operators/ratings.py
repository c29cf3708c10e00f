"""Cleaning and reducing the rating feed.

The feed is explicit ratings in arrival order with re-sent copies,
re-ratings, late rows and missing fields. The operators here

* split it into usable rows and a quarantine with a reason,
* collapse exact copies (``ingest``),
* reduce it to the current rating of each (user, item) pair (``latest``),
* merge a batch into a current-ratings table (``merge_latest``).

The current rating of a pair is the row with the latest ``rated_at``; among
rows sharing that time the highest rating wins. That rule is a maximum over
``(rated_at, rating)``, so it is associative, commutative and idempotent:
batches can be merged in any split and order, and replaying a batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]
RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"

_REASON = (
    "CASE WHEN user_id IS NULL THEN 'missing user_id' "
    "WHEN item_id IS NULL THEN 'missing item_id' "
    "WHEN rating IS NULL THEN 'missing rating' "
    "WHEN rated_at IS NULL THEN 'missing rated_at' "
    "WHEN isnan(rating) OR abs(rating) = double('infinity') THEN 'rating not finite' END"
)


def with_reason(ratings: DataFrame) -> DataFrame:
    """The feed's four columns plus ``reason`` (NULL for a usable row)."""
    return ratings.selectExpr(*RATING_COLUMNS, f"{_REASON} AS reason")


def usable(ratings: DataFrame) -> DataFrame:
    """Rows with all four fields present and a finite rating."""
    return ratings.select(*RATING_COLUMNS).where(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL "
        "AND rated_at IS NOT NULL AND NOT isnan(rating) "
        "AND abs(rating) != double('infinity')"
    )


def quarantine(ratings: DataFrame) -> DataFrame:
    """Unusable rows with the reason they were set aside."""
    return with_reason(ratings).where("reason IS NOT NULL")


def ingest(ratings: DataFrame) -> DataFrame:
    """Usable rows with exact copies collapsed; re-ratings and late rows stay.

    Copies are collapsed map-side first, so a row re-sent many times costs
    one shuffle record per partition.
    """
    return usable(ratings).dropDuplicates(RATING_COLUMNS)


def latest_at_each_time(rows: DataFrame) -> DataFrame:
    """The highest rating per user, item and time, which collapses copies."""
    return rows.groupBy("user_id", "item_id", "rated_at").agg(F.max("rating").alias("rating"))


def with_fewer_copies(rows: DataFrame) -> DataFrame:
    """The highest rating per user, item and time among rows that are read together.

    Nothing is shuffled, so some copies stay; of a large group, about one for
    every ten thousand rows. A later ``latest`` gives the same result.
    """
    keys = ["user_id", "item_id", "rated_at"]

    def reduce(batches):
        import pyarrow as pa

        for batch in batches:
            highest = pa.table(batch).group_by(keys, use_threads=False).aggregate([("rating", "max")])
            columns = [highest["rating_max" if name == "rating" else name] for name in RATING_COLUMNS]
            yield from pa.table(columns, names=RATING_COLUMNS).to_batches()

    return rows.select(*RATING_COLUMNS).mapInArrow(reduce, RATING_SCHEMA)


def latest(rows: DataFrame) -> DataFrame:
    """Current rating per (user_id, item_id): latest time, then highest rating.

    Two hash aggregations, each combined map-side before its shuffle: the
    highest rating per (pair, time), which collapses re-sent copies in the
    partition where they are read, then the rating at the latest time per
    pair (``max_by`` over a unique time). A group of copies holding a large
    share of the feed is therefore reduced to one row per partition before
    anything is shuffled.
    """
    return latest_at_each_time(rows).groupBy("user_id", "item_id").agg(
        F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at")
    )


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge usable batch rows into a current-ratings table.

    A new pair is inserted; a present pair takes the batch row only when it
    is later, or equally late with a higher rating. Returns the merged
    table; the same batch merged twice gives the same table.
    """
    both = target.select(*RATING_COLUMNS).unionByName(batch.select(*RATING_COLUMNS))
    return latest(both)
