"""Written tables lose nothing when writers meet or stop halfway."""

import glob
import os
import shutil

import pytest

from clusterframe.sources import versioned
from clusterframe.sources.batches import add_batch, read_batches
from clusterframe.streaming.points import _update_model


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_batches_add_up_once_complete(spark, scratch):
    root = scratch + "/t"
    add_batch(spark.range(3), root)
    add_batch(spark.range(0), root)
    add_batch(spark.range(3, 5), root)
    os.makedirs(root + "/batch=stopped/_temporary/0")
    shutil.copy(glob.glob(root + "/batch=*/part-*.parquet")[0], root + "/batch=stopped/_temporary/0")  # what a stopped writer leaves
    assert ids(read_batches(spark, root, "id BIGINT")) == list(range(5))


def test_stale_commit_changes_nothing(spark, scratch):
    root = scratch + "/t"
    first = versioned.commit(spark, spark.range(2), root)
    versioned.commit(spark, spark.range(4), root)
    with pytest.raises(versioned.Conflict):
        versioned.commit(spark, spark.range(9), root, first)
    assert ids(versioned.read(spark, root)) == [0, 1, 2, 3]


def test_half_written_commit_is_not_seen(spark, scratch):
    root = scratch + "/t"
    versioned.commit(spark, spark.range(2), root)
    with open(root + "/_commits/draft-0", "w"):
        pass  # what a writer leaves that stops before its rename
    assert ids(versioned.read(spark, root)) == [0, 1]
    versioned.commit(spark, spark.range(3), root)
    assert ids(versioned.read(spark, root)) == [0, 1, 2]


def test_repeated_batch_moves_no_center(spark, scratch):
    update = _update_model(scratch + "/m", [[0.0], [10.0]], 0.5)
    batch = spark.createDataFrame([([1.0],), ([9.0],)], "features ARRAY<DOUBLE>")
    update(batch, 0)
    once = sorted(map(tuple, versioned.read(spark, scratch + "/m").collect()))
    update(batch, 0)
    assert sorted(map(tuple, versioned.read(spark, scratch + "/m").collect())) == once
