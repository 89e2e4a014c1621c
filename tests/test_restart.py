"""Restart safety: the resumable sweep, the current-card upsert and the card streams."""

import datetime
import os

import numpy as np
from segmenta.plans.current_cards import current_cards_upsert_job, upsert_current_cards
from segmenta.schema import CARD_COLUMNS, CARD_SCHEMA
from segmenta.sources import versioned
from segmenta.streaming import cards as streams


def card(card_id, player, updated, ingested, skill=50, position="ST"):
    return tuple([card_id, player, "P. Q", 70, position, 1, "ITA", 2025, updated, ingested] + [skill] * 40)


def day(n, hour=0):
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n, hours=hour)


# Made-up cards: player 1 gets a newer card, then a late older one; card 12 is re-sent.
CARDS = [
    card(10, 1, day(0), day(1), 30),
    card(11, 1, day(40), day(41), 60),
    card(12, 2, day(5), day(6), 80, "GK"),
    card(13, 1, day(20), day(70), 40),
    card(12, 2, day(5), day(75), 80, "GK"),
    card(14, 3, day(60), day(76), 20, "cb"),
]


def test_upsert_resumes_without_double_applying(spark, scratch):
    df = spark.createDataFrame(CARDS, CARD_SCHEMA)
    expected = {1: 11, 2: 12, 3: 14}
    first = upsert_current_cards(spark, df, f"{scratch}/a", "first", batches_per_commit=1, stop_after=1)
    assert len(first) == 1
    rest = upsert_current_cards(spark, df, f"{scratch}/a", "first", batches_per_commit=1)
    assert set(first).isdisjoint(rest)
    again = upsert_current_cards(spark, df, f"{scratch}/a", "first", batches_per_commit=1)
    assert again == []
    table = versioned.read_current(spark, f"{scratch}/a")
    assert {r["player_id"]: r["card_id"] for r in table.collect()} == expected
    assert table.columns == CARD_COLUMNS
    upsert_current_cards(spark, df, f"{scratch}/b", "first", batches_per_commit=None)
    one_go = versioned.read_current(spark, f"{scratch}/b")
    assert sorted(one_go.collect(), key=str) == sorted(table.collect(), key=str)


def test_a_second_delivery_of_the_same_month_is_applied(spark, scratch):
    root = f"{scratch}/deliveries"
    upsert_current_cards(spark, spark.createDataFrame(CARDS[:1], CARD_SCHEMA), root, "monday")
    later = spark.createDataFrame([card(15, 1, day(1), day(2)), card(16, 4, day(1), day(2))], CARD_SCHEMA)
    assert upsert_current_cards(spark, later, root, "tuesday") == [202501]
    assert {r["player_id"]: r["card_id"] for r in versioned.read_current(spark, root).collect()} == {1: 15, 4: 16}


def test_daily_counts_do_not_depend_on_the_order_of_files(spark, scratch):
    src, centres = f"{scratch}/unordered", np.array([[30.0] * 34, [70.0] * 34])
    os.makedirs(src)
    cards = [card(i, i, day(400 - 90 * i), day(400 - 90 * i), 20 + 60 * (i % 2)) for i in range(5)]
    for i, row in enumerate(cards):
        _drop(spark, [row], src, f"part{i}")
    streams.daily_cluster_counts(spark, f"{src}/*/*.parquet", f"{scratch}/counts", centres)
    assert sum(r["cards"] for r in versioned.read_current(spark, f"{scratch}/counts/table").collect()) == 5


def _drop(spark, rows, folder, name):
    spark.createDataFrame(rows, CARD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_streams_restart_and_ignore_resent_and_late_cards(spark, scratch):
    src = f"{scratch}/incoming"
    os.makedirs(src)
    _drop(spark, CARDS[:3], src, "part1")
    glob = f"{src}/*/*.parquet"
    centres = np.array([[30.0] * 34, [70.0] * 34])
    streams.current_cards(spark, glob, f"{scratch}/cur")
    streams.position_distribution(spark, glob, f"{scratch}/pos")
    streams.assign_cards(spark, glob, f"{scratch}/asg", centres)
    streams.daily_cluster_counts(spark, glob, f"{scratch}/day", centres)
    _drop(spark, CARDS[3:], src, "part2")
    streams.current_cards(spark, glob, f"{scratch}/cur")
    streams.position_distribution(spark, glob, f"{scratch}/pos")
    streams.assign_cards(spark, glob, f"{scratch}/asg", centres)
    streams.daily_cluster_counts(spark, glob, f"{scratch}/day", centres)

    cur = versioned.read_current(spark, f"{scratch}/cur/table")
    assert {r["player_id"]: r["card_id"] for r in cur.collect()} == {1: 11, 2: 12, 3: 14}
    pos = {r["position"]: r["count"] for r in versioned.read_current(spark, f"{scratch}/pos/table").collect()}
    assert pos == {"Attaccante": 3, "Portiere": 1, "NotDefined": 1}
    asg = spark.read.parquet(f"{scratch}/asg/assigned").collect()
    assert sorted(r["card_id"] for r in asg) == [10, 11, 12, 13, 14]
    assert {r["card_id"]: r["prediction"] for r in asg} == {10: 0, 11: 1, 12: 1, 13: 0, 14: 0}
    daily = {(r["day"], r["prediction"]): r["cards"] for r in versioned.read_current(spark, f"{scratch}/day/table").collect()}
    assert sum(daily.values()) == 5
    assert daily[(datetime.date(2025, 1, 21), 0)] == 1


def test_upsert_applies_a_table_that_has_grown(spark, scratch):
    def current(rows):
        spark.createDataFrame(rows, CARD_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/grown/player_cards.parquet")
        return sorted(current_cards_upsert_job(spark, f"{scratch}/grown", f"{scratch}/lasting").collect())

    assert len(current(CARDS[:2])) < 3
    assert current(CARDS) == sorted(current_cards_upsert_job(spark, f"{scratch}/grown", f"{scratch}/fresh").collect())


def test_upsert_rewrites_only_the_buckets_of_changed_keys(spark, scratch):
    root = f"{scratch}/buckets"
    rows = lambda *players: spark.createDataFrame([card(100 + p, p, day(p % 9), day(p % 9)) for p in players], CARD_SCHEMA)
    versioned.upsert(rows(*range(200)), root, 0, "player_id", ["updated_at", "card_id"], n_buckets=16)
    before = set(versioned.read_current(spark, root).inputFiles())
    late, newer = card(1, 7, day(-50), day(90)), card(999, 7, day(50), day(90))
    for version, row in enumerate((late, newer), 1):
        versioned.upsert(spark.createDataFrame([row], CARD_SCHEMA), root, version, "player_id", ["updated_at", "card_id"])
    after = versioned.read_current(spark, root)
    assert len(before - set(after.inputFiles())) == 1  # both cards are of one player
    found = {r["player_id"]: r["card_id"] for r in after.collect()}
    assert found == {p: 100 + p for p in range(200)} | {7: 999}
    versioned.upsert(rows(), root, 3, "player_id", ["updated_at", "card_id"])
    assert versioned.read_current(spark, root).count() == 200


def test_an_empty_table_keeps_its_columns(spark, scratch):
    versioned.upsert(spark.createDataFrame([], CARD_SCHEMA), f"{scratch}/none", 0, "player_id", ["updated_at"])
    table = versioned.read_current(spark, f"{scratch}/none")
    assert table.columns == CARD_COLUMNS and not table.count()
