"""Each row gets the latest fact of its key that was known at its time."""

import random
from datetime import datetime, timedelta

from segmenta.operators.asof import latest_known

DAY = datetime(2024, 5, 1)


def at(hours):
    return None if hours is None else DAY + timedelta(hours=hours)


def joined(spark, rows, facts):
    left = spark.createDataFrame([(i, k, at(h)) for i, (k, h) in enumerate(rows)], "row long, club long, time timestamp_ntz")
    right = spark.createDataFrame([(k, at(h), i, v) for i, (k, h, v) in enumerate(facts)], "club long, since timestamp_ntz, fact long, style string")
    found = latest_known(left, right.withColumnRenamed("club", "owner"), "club", "time", "owner", "since", "fact", ["style"])
    assert found.columns == ["row", "club", "time", "style"]
    return [r["style"] for r in sorted(found.collect())]


def test_ties_nulls_and_late_facts(spark):
    facts = [(1, 10, "first"), (1, 10, "second"), (1, 500, "late"), (None, 0, "nobody"), (2, None, "undated"), (3, 40, None)]
    rows = [(1, 9), (1, 10), (1, 499), (1, 500), (None, 50), (2, 50), (1, None), (3, 41), (4, 41)]
    assert joined(spark, rows, facts) == [None, "second", "second", "late", None, None, None, None, None]


def test_equals_a_search_through_all_facts(spark):
    rng = random.Random(4)
    facts = [(rng.randint(1, 3), rng.randint(0, 400), f"s{i}") for i in range(120)]
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, 4]), rng.randint(0, 400)) for _ in range(600)]
    expected = []
    for club, time in rows:
        known = [(h, i, v) for i, (k, h, v) in enumerate(facts) if k == club and h <= time]
        expected.append(max(known)[2] if known else None)
    assert joined(spark, rows, facts) == expected


def test_no_facts_and_no_rows(spark):
    assert joined(spark, [(1, 5)], []) == [None]
    assert joined(spark, [], [(1, 5, "a")]) == []
