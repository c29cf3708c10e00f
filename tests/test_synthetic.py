"""Seeded generators: ranges, repeatability across partitionings and the
expected height means of the people table."""

from clusterframe.sources.synthetic import generate_ages, generate_people


def test_ages_are_repeatable(spark):
    a = generate_ages(spark, 5000, seed=3, partitions=2).orderBy("id").collect()
    b = generate_ages(spark, 5000, seed=3, partitions=7).orderBy("id").collect()
    assert a == b
    assert [r["id"] for r in a] == list(range(1, 5001))
    assert min(r["age"] for r in a) >= 0 and max(r["age"] for r in a) <= 99


def test_people_heights(spark):
    rows = generate_people(spark, 40000, seed=5).collect()
    assert {r["gender"] for r in rows} == {"M", "F"}
    assert all(100 <= r["height"] <= 219 for r in rows)
    men = [r["height"] for r in rows if r["gender"] == "M"]
    women = [r["height"] for r in rows if r["gender"] == "F"]
    assert abs(sum(men) / len(men) - 166.318) < 1.0
    assert abs(sum(women) / len(women) - 143.591) < 1.0
