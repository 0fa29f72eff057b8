import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.cleaning import band, full_match, standardize_name, strict_int
from tessera.functions.maps import merge_defaults, positions_map, without_key
from tessera.operators.analytics import above_group_average, group_extremes, percent
from tessera.operators.ordering import number_rows
from tessera.operators.relational import missing_ids, relational_division
from tessera.operators.sequences import (
    first_pair_with_sum,
    keyed_prefix,
    longest_span_with_sum,
    next_greater,
)


def test_above_group_average_keeps_null_group(spark):
    rows = [("a", "X", 100), ("b", "X", 50), ("c", None, 10), ("d", None, 30),
            ("e", "Y", None), ("f", "Y", 7), ("a", "X", 100)]
    df = spark.createDataFrame(rows, "id string, g string, v int")
    window_form = sorted(r["id"] for r in above_group_average(df, "g", "v").collect())
    join_form = sorted(
        r["id"] for r in above_group_average(df, "g", "v", null_group_matches=False).collect()
    )
    assert window_form == ["a", "a", "d"]  # X mean 83.3, NULL mean 20, Y mean 7
    assert join_form == ["a", "a"]


def test_group_extremes_keeps_ties_and_single_value_groups(spark):
    rows = [("a", "X", 5), ("b", "X", 5), ("c", "X", 1), ("d", "Y", 3), ("e", "Z", None)]
    out = group_extremes(spark.createDataFrame(rows, "id string, g string, v int"), "g", "v")
    got = sorted((r["id"], r["is_max"], r["is_min"]) for r in out.collect())
    assert got == [("a", True, False), ("b", True, False), ("c", False, True), ("d", True, True)]


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 800)], "p long, w long")
    got = [r[0] for r in df.select(percent("p", "w", 2)).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0, 0.13]


def test_number_rows_matches_sort(spark):
    random.seed(7)
    rows = [(random.choice([None, "a", "b", "c"]), random.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = number_rows(df, [F.col("g").asc_nulls_first(), F.col("v").desc()], partitions=7)
    got = [(r["g"], r["v"]) for r in out.orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", -r[1]))
    assert got == expected
    assert sorted(r["position"] for r in out.collect()) == list(range(1, 301))


def test_keyed_prefix_carries_across_partitions(spark):
    random.seed(3)
    # one hot key with most rows, plus small keys, spread over many partitions
    rows = [(1 if random.random() < 0.7 else random.randint(2, 6), i, random.randint(-3, 9))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, t long, a long").repartition(13)
    out = keyed_prefix(df, ["k"], [F.col("t")], "a")
    got = {(r["k"], r["t"]): (r["pos"], r["running"]) for r in out.collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        seq = sorted((t, a) for kk, t, a in rows if kk == k)
        total = 0
        for i, (t, a) in enumerate(seq, 1):
            total += a
            expected[(k, t)] = (i, total)
    assert got == expected


def _brute_pairs(seq, target):
    for j in range(len(seq)):
        for i in range(j - 1, -1, -1):
            if seq[i][1] + seq[j][1] == target:
                return seq[i], seq[j]
    return None


def _brute_span(amounts, target):
    best = 0
    for i in range(len(amounts)):
        s = 0
        for j in range(i, len(amounts)):
            s += amounts[j]
            if s == target:
                best = max(best, j - i + 1)
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_pair_and_span_match_brute_force(spark, seed):
    random.seed(seed)
    rows = []
    for eid in range(400):
        user = random.randint(1, 6)
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=random.randint(0, 50))
        amount = random.choice([0, 10, 20, 30, 50, 50, 70, 80, 90, 100, -10, 110])
        rows.append((user, ts, eid % 350, float(amount)))
    rows += rows[:20]  # exact copies tie on every order column
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, event_id long, value double")
    df = df.withColumn("amount", F.floor("value").cast("long"))
    pairs = {
        r["user_id"]: (r["first_event_id"], r["first_amount"], r["second_event_id"], r["second_amount"])
        for r in first_pair_with_sum(df, "user_id", ["ts", "event_id", "value"], "amount",
                                     "event_id", 100).collect()
    }
    spans = {r["user_id"]: r["longest_len"] for r in longest_span_with_sum(
        df, "user_id", [F.col("ts"), F.col("event_id"), F.col("value")], "amount", 100,
).collect()}
    for user in {r[0] for r in rows}:
        seq = sorted(((r[1], r[2], r[3]), int(r[3]), r[2]) for r in rows if r[0] == user)
        found = _brute_pairs([(s[0], s[1], s[2]) for s in seq], 100)
        if found is None:
            assert user not in pairs
        else:
            (ki, ai, ei), (kj, aj, ej) = found
            assert pairs[user] == (ei, ai, ej, aj)
        assert spans[user] == _brute_span([s[1] for s in seq], 100)


def test_next_greater_skips_nulls_and_equal_values(spark):
    rows = [(1, 1, 5), (1, 2, None), (1, 3, 5), (1, 4, 7), (1, 5, 6), (2, 1, 3)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    out = next_greater(df, "k", [F.col("t")], "v", "nxt")
    got = {(r["k"], r["t"]): r["nxt"] for r in out.collect()}
    assert got == {(1, 1): 7, (1, 2): None, (1, 3): 7, (1, 4): None, (1, 5): None, (2, 1): None}


def test_relational_division(spark):
    facts = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "a"), (2, "z"), (2, "y"), (3, "a"), (3, "b"), (3, "b")],
        "e long, item string")
    assert sorted(r[0] for r in relational_division(facts, "e", "item", ["a", "b"]).collect()) == [1, 3]
    assert relational_division(facts, "e", "item", []).count() == 0


def test_missing_ids(spark):
    df = spark.createDataFrame([(3,), (5,), (5,), (8,)], "id long")
    assert sorted(r[0] for r in missing_ids(df, "id").collect()) == [4, 6, 7]
    assert missing_ids(df.limit(0), "id").count() == 0


def test_cleaning_expressions(spark):
    # made-up names and addresses for the test
    rows = [("  jOHN \t  o'brien-smith ", "a.b@example.com\n", " 3,000", "-1"),
            (None, " x@y.org", "42 ", "abc")]
    df = spark.createDataFrame(rows, "name string, email string, s1 string, s2 string")
    out = df.select(
        standardize_name("name").alias("n"),
        standardize_name(standardize_name("name")).alias("n2"),
        full_match("email", r"^[a-z.]+@[a-z]+\.[a-z]{2,}$").alias("ok"),
        strict_int("s1").alias("i1"), strict_int("s2").alias("i2"),
        band(strict_int("s1"), (2000, 4000), ("Low", "Medium", "High")).alias("b"),
    ).collect()
    assert out[0]["n"] == "John O'brien-smith" and out[0]["n"] == out[0]["n2"]
    assert out[0]["ok"] is False and out[1]["ok"] is False
    assert (out[0]["i1"], out[0]["i2"], out[0]["b"]) == (None, -1, None)
    assert (out[1]["i1"], out[1]["i2"], out[1]["n"]) == (42, None, None)


def test_map_helpers(spark):
    rows = [(1, ["en", "ta", None, "en"]), (2, []), (3, ["ta"])]
    df = spark.createDataFrame(rows, "id long, langs array<string>")
    m = positions_map("langs")
    out = {r["id"]: (r["m"], r["u"]) for r in df.select(
        "id", m.alias("m"), without_key(merge_defaults(m, {"English": 0, "en": 9}), "ta").alias("u")
    ).collect()}
    assert out[1] == ({"en": 4, "ta": 2}, {"en": 4, "English": 0})
    assert out[2] == ({}, {"English": 0, "en": 9})
    assert out[3] == ({"ta": 1}, {"English": 0, "en": 9})


def test_changes_and_centred_mean_match_scan(spark):
    from tessera.operators.sequences import centred_mean, changes_only

    random.seed(11)
    rows = [(random.choice([1, 1, 1, 2, 3]), i, random.choice(["a", "b", None]),
             random.choice([None, 10, 20, 35])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, t long, s string, v long").repartition(9)
    kept = changes_only(df, "k", [F.col("t")], "s")
    got = sorted((r["k"], r["t"]) for r in kept.collect())
    expected = []
    for k in {r[0] for r in rows}:
        seq = sorted((t, s) for kk, t, s, _ in rows if kk == k)
        expected += [(k, t) for j, (t, s) in enumerate(seq) if j == 0 or seq[j - 1][1] != s]
    assert got == sorted(expected)
    means = {(r["k"], r["t"]): r["m"] for r in centred_mean(
        df, "k", [F.col("t")], "v", "m").collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, _, v in rows if kk == k)
        for j, (t, v) in enumerate(seq):
            vals = [x[1] for x in seq[max(0, j - 1): j + 2] if x[1] is not None]
            want = sum(vals) / len(vals) if vals else None
            assert means[(k, t)] == pytest.approx(want) if want is not None else means[(k, t)] is None


@pytest.mark.parametrize("block", [1024, 3, 50])
def test_next_greater_paths_match_brute_force(spark, block):
    random.seed(5)
    rows = [(random.choice([1, 1, 1, 2, 3]), i, random.choice([None, 1, 2, 3, 5, 8, 8, 13]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t long, v long").repartition(7)
    out = next_greater(df, "k", [F.col("t")], "v", "nxt", block=block)
    got = {(r["k"], r["t"]): r["nxt"] for r in out.collect()}
    assert len(got) == len(rows) and out.count() == len(rows)
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for j, (t, v) in enumerate(seq):
            want = None
            if v is not None:
                want = next((x for _, x in seq[j + 1:] if x is not None and x > v), None)
            assert got[(k, t)] == want, (k, t, v)


def test_map_from_lists(spark):
    from tessera.functions.maps import map_from_lists

    rows = [(["a", "b", "a", None], [1, 2, 3, 4]), (["x", "y"], [9]), ([], [1])]
    df = spark.createDataFrame(rows, "k array<string>, v array<int>")
    got = [r[0] for r in df.select(map_from_lists("k", "v")).collect()]
    assert got == [{"a": 3, "b": 2}, {"x": 9}, {}]
    const = [r[0] for r in df.select(map_from_lists("k", constant=0)).collect()]
    assert const == [{"a": 0, "b": 0}, {"x": 0, "y": 0}, {}]


def test_words_and_characters(spark):
    from tessera.functions.text import characters, sorted_characters, words

    # made-up text with unusual white space and a character beyond the BMP
    rows = [("  Car car. x\u0085y\ttab ",), ("",), (None,), ("a😀b",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(words("t").alias("w"), characters("t").alias("c"),
                    sorted_characters("t").alias("s")).collect()
    assert out[0]["w"] == ["Car", "car.", "x", "y", "tab"]
    assert out[1]["w"] == [] and out[1]["c"] == [] and out[2]["w"] is None
    assert out[3]["c"] == ["a", "😀", "b"] and out[3]["s"] == "ab😀"


def test_operators_accept_empty_input(spark, tmp_path):
    import datetime as dt

    from tessera.operators.analytics import describe_column, value_distribution
    from tessera.operators.quality import quality_summary
    from tessera.sources.xml import XmlLayout, export_xml

    empty = spark.createDataFrame([], "g string, v int, t long")
    assert above_group_average(empty, "g", "v").count() == 0
    assert group_extremes(empty, "g", "v").count() == 0
    assert value_distribution(empty, "g", rank_name="rank").count() == 0
    assert number_rows(empty, [F.col("v")]).count() == 0
    assert number_rows(empty, [F.col("v")], partitions=3).count() == 0
    assert keyed_prefix(empty, ["g"], [F.col("t")], "v").count() == 0
    assert next_greater(empty, "g", [F.col("t")], "v", "n", block=4).count() == 0
    stats = {r["summary"]: r["v"] for r in describe_column(empty, "v").collect()}
    assert stats == {"count": 0.0, "mean": None, "stddev": None, "min": None, "max": None}
    q = quality_summary(empty, "g", ["g"]).first()
    assert (q["total_records"], q["null_count"], q["duplicate_count"]) == (0, 0, 0)
    n = export_xml(empty.coalesce(1), str(tmp_path / "x"), XmlLayout("rows", "row"),
                   dt.datetime(2026, 1, 1))
    assert n == 0
    texts = [p.read_text() for p in (tmp_path / "x").glob("*.txt")]
    assert texts and all('record_count="0"' in t and t.rstrip().endswith("</rows>") for t in texts)


def test_attach_falls_back_to_shuffle_join_beyond_the_bound(spark):
    from tessera.operators.joins import attach

    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4)], "g string, v int")
    per_group = spark.createDataFrame([("a", 10), (None, 30), ("b", 20)], "g string, t int")
    small = sorted(map(tuple, attach(rows, per_group, ["g"]).collect()), key=repr)
    big = attach(rows, per_group, ["g"], max_rows=0)
    assert sorted(map(tuple, big.collect()), key=repr) == small
    assert len(small) == 3  # the NULL group matches NULL; "c" has no group


def test_layout_partitions_follow_the_input(spark):
    from tessera.sources.tables import WRITE_BYTES, layout_partitions

    large = spark.range(10**12)  # eight bytes a row; never computed
    assert layout_partitions(spark.range(10)) == spark.sparkContext.defaultParallelism
    assert layout_partitions(large) == 8 * 10**12 // WRITE_BYTES
    some = spark.range(10**6)
    joined = some.join(some.withColumnRenamed("id", "other"), F.col("id") == F.col("other"), "left")
    assert layout_partitions(joined) == spark.sparkContext.defaultParallelism


def test_xml_export_keeps_all_rows_of_a_shuffled_frame(spark, tmp_path):
    import datetime as dt
    import re

    from tessera.sources.xml import XmlLayout, export_xml

    frame = spark.range(20_000).selectExpr("id % 7001 AS a", "'x' AS b").dropDuplicates(["a"])
    path = str(tmp_path / "xml")
    assert export_xml(frame, path, XmlLayout("rows", "row"), dt.datetime(2026, 1, 1)) == 7001
    total = 0
    for part in (tmp_path / "xml").glob("part-*"):
        text = part.read_text()
        (count,) = re.findall('record_count="([0-9]+)"', text)
        assert int(count) == text.count("<row>")
        total += int(count)
    assert total == 7001


def test_describe_fractions(spark):
    from tessera.operators.analytics import describe_column

    frame = spark.createDataFrame([(0.4,), (0.4,), (1.4,), (None,)], "v double")
    got = {r[0]: r[1] for r in describe_column(frame, "v").collect()}
    assert got["count"] == 3 and abs(got["mean"] - 2.2 / 3) < 1e-9 and got["max"] == 1.4


def test_appends_follow_an_archived_table(spark, tmp_path):
    import datetime as dt

    from tessera.plans.maintenance import archive_old_rows
    from tessera.sources.tables import write_table

    rows = spark.createDataFrame([(1, "2020-01-01"), (2, "2026-01-01")], "id int, day string")
    path = str(tmp_path / "t")
    spark.sql("DROP TABLE IF EXISTS moved_rows")
    for kept in (1, 2):
        write_table(rows, "moved_rows", "append", path=path)
        moved = archive_old_rows(spark, "moved_rows", str(tmp_path / "old"), "day", dt.date(2026, 2, 1))
        assert moved.first()["archived_count"] == 1
        assert [r.id for r in spark.table("moved_rows").collect()] == [2] * kept
    assert spark.read.parquet(str(tmp_path / "old")).count() == 2
    spark.sql("DROP TABLE moved_rows")
