"""As-of joins, typing errors, table comparison, quantiles, layouts and report upkeep on rows made up here."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators import typos
from tessera.operators.asof import as_of_join
from tessera.operators.reconcile import differing_keys
from tessera.operators.sequences import quantiles_by_key
from tessera.operators.typos import one_edit_pairs
from tessera.plans.revenue import deliver_orders
from tessera.session import fresh_dir
from tessera.sources.tables import write_grid


@pytest.mark.parametrize("users", [1, 40])
def test_as_of_join_matches_brute_force_with_hot_and_short_keys(spark, users):
    chance = random.Random(users)
    known = [(chance.choice([None, *range(users)]), chance.choice([None, *range(300)]),
              chance.choice([None, "a", "b"]), i % 3) for i in range(500)]
    rows = [(i, chance.choice([None, *range(users)]), chance.choice([None, *range(-5, 320)])) for i in range(2000)]
    got = as_of_join(
        spark.createDataFrame(rows, "id int, user int, at int").repartition(5),
        spark.createDataFrame(known, "user int, seen int, tier string, rank int").repartition(3),
        "user", "at", "seen", ["tier", "rank"])
    want = []
    for i, user, at in rows:
        states = [k for k in known if None not in (user, at, k[1]) and k[0] == user and k[1] <= at]
        best = max(states, key=lambda k: (k[1], k[2] is not None, k[2] or "", k[3]), default=(None,) * 4)
        want.append((i, user, at, *best[1:]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want, key=lambda r: r[0])


def edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row, last = [i], row
        for j, b in enumerate(other, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def test_one_edit_pairs_match_brute_force(spark):
    chance = random.Random(5)
    texts = ["".join(chance.choices("ab\u00fc\U0001f600 ", k=chance.randint(1, 5))) for _ in range(300)]
    left, right = [*texts[:150], None, ""], [*texts[150:], None, "", "x"]
    frames = [spark.createDataFrame([(t,) for t in side], f"{name} string") for side, name in ((left, "l"), (right, "r"))]
    got = [tuple(r) for r in one_edit_pairs(*frames, "l", "r").collect()]
    want = {(a, b, edits(a, b)) for a in left for b in right if a and b and edits(a, b) <= 1}
    assert len(got) == len(set(got)) and set(got) == want


def test_one_edit_pairs_send_packed_hashes_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(typos, "BUCKET_HASHES", 100)
    chance = random.Random(6)
    left, right = (["".join(chance.choices("abc", k=chance.randint(3, 6))) for _ in range(100)] for _ in range(2))
    frames = [spark.createDataFrame([(t,) for t in side], "t string").toDF(name) for side, name in ((left, "l"), (right, "r"))]
    pairs = one_edit_pairs(*frames, "l", "r")
    # A row for each character of each text would be many times the input.
    assert "Generate" not in pairs._jdf.queryExecution().toString()
    want = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 1}
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(want)
    assert one_edit_pairs(frames[0].limit(0), frames[1], "l", "r").count() == 0


def test_differing_keys(spark):
    ours = [("a", 1, None), ("a", 1, None), ("b", 2, "x"), ("c", 3, ""), ("d", None, "x"), ("same", 1, "y"), (None, 1, "z")]
    theirs = [("a", 1, None), ("b", 2, "x"), ("b", 2, "x"), ("c", 3, None), ("e", 1, "x"), ("same", 1, "y"), (None, 1, "z")]
    kind = "id string, n int, t string"
    left, right = (spark.createDataFrame(rows, kind) for rows in (ours, theirs))
    assert sorted(tuple(r) for r in differing_keys(left, right, "id").collect()) == [
        ("a", "changed", 2, 1), ("b", "changed", 1, 2), ("c", "changed", 1, 1), ("d", "missing", 1, 0),
        ("e", "extra", 0, 1)]
    assert differing_keys(left, left.orderBy("n"), "id").count() == 0
    assert differing_keys(left, left.limit(0), "id").count() == 6


def test_quantiles_of_one_hot_key(spark):
    values = [float(i * 7919 % 5003) for i in range(5003)]
    rows = [("hot", v) for v in values] + [("one", 3.0), ("none", None), (None, 1.0), (None, 2.0)]
    frame = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r.k: tuple(r)[1:] for r in quantiles_by_key(frame, "k", "v", {"low": 0.25, "top": 1.0}).collect()}
    assert got == {"hot": (5003, 1250.5, 5002.0), "one": (1, 3.0, 3.0), None: (2, 1.25, 2.0)}


def test_lookups_by_either_column_read_few_files(spark):
    rows = spark.range(20_000).select(
        (F.xxhash64("id") % 500).alias("customer"), (F.xxhash64("id", F.lit(1)) % 300).alias("day"))
    table = f"grid_{uuid.uuid4().hex[:8]}"
    write_grid(rows, table, "customer", "day", path=fresh_dir(spark, table))
    spans = spark.table(table).groupBy(F.input_file_name()).agg(
        *[f(c) for c in ("customer", "day") for f in (F.min, F.max)]).collect()
    assert len(spans) >= 64 and spark.table(table).drop("cell").exceptAll(rows).count() == 0
    for at, column in ((1, "customer"), (3, "day")):
        values = [r[0] for r in rows.select(column).distinct().collect()]
        read = sum(s[at] <= v <= s[at + 1] for v in values for s in spans)
        assert read <= len(values) * len(spans) / 4
    write_grid(rows.limit(5), f"{table}_few", "customer", "day", path=fresh_dir(spark, table))
    assert spark.table(f"{table}_few").select(F.input_file_name()).distinct().count() == 5


def test_deliveries_lead_to_one_report_in_any_order(spark):
    day = [dt.date(2026, 1, d) for d in range(1, 5)]
    lines = spark.createDataFrame(
        [(1, 1, 2, 1.5), (1, 1, 2, 1.5), (2, 1, None, 9.0), (3, 2, 1, 0.1), (4, 4, 3, 0.2)],
        "order_item_id long, order_id long, quantity int, unit_price double")
    drops = {
        1: [(1, day[0], "complete"), (1, day[0], "complete"), (2, day[0], "complete"), (3, day[1], "complete")],
        2: [(2, day[0], "cancelled"), (3, day[2], "complete"), (4, day[3], "pending")],
        3: [(4, day[3], "complete")],
    }
    for order in ((1, 2, 3), (3, 2, 1, 2), (2, 1, 1, 3)):
        report = f"revenue_{uuid.uuid4().hex[:8]}"
        folder = fresh_dir(spark, report)
        for number in order:
            rows = spark.createDataFrame(drops[number], "order_id long, order_date date, order_status string")
            deliver_orders(rows, number, lines, report, folder)
        got = sorted(tuple(r) for r in spark.table(report).collect())
        assert got == [(day[0], 1, 3.0), (day[2], 1, 0.0), (day[3], 1, pytest.approx(0.6))]
