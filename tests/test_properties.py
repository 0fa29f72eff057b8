"""Properties over generated rows: equivalent forms agree, and results do not
depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.analytics import above_group_average, share_above_average
from tessera.operators.sequences import first_repeat

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["IT", "HR", "it", " HR", None]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=200_000)),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=6))
def test_window_and_join_forms_agree_on_known_groups(spark, rows, parts):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)],
                               "id long, g string, v int").repartition(parts)
    window_form = above_group_average(df, "g", "v").where(F.col("g").isNotNull())
    join_form = above_group_average(df, "g", "v", null_group_matches=False)
    a = sorted(r["id"] for r in window_form.collect())
    b = sorted(r["id"] for r in join_form.collect())
    assert a == b
    for g in {g for g, _ in rows if g is not None}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            mean = sum(vals) / len(vals)
            want = sorted(i for i, (gg, v) in enumerate(rows) if gg == g and v is not None and v > mean)
            assert sorted(r["id"] for r in join_form.collect() if r["g"] == g) == want


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=6))
def test_share_above_average_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int")
    one = sorted(map(tuple, share_above_average(df.coalesce(1), "g", "v").collect()), key=repr)
    many = sorted(map(tuple, share_above_average(df.repartition(parts), "g", "v").collect()), key=repr)
    assert one == many


@SETTINGS
@given(seq=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6), st.sampled_from("abc")),
                    min_size=1, max_size=30))
def test_first_repeat_matches_scan(spark, seq):
    df = spark.createDataFrame(seq, "k long, t long, s string")
    got = {r["k"]: r["fr"] for r in first_repeat(df, "k", "t", "s", "fr",
).collect()}
    for k in {k for k, _, _ in seq}:
        ordered = sorted((t, s) for kk, t, s in seq if kk == k)
        seen, want = set(), None
        for _, s in ordered:
            if s in seen:
                want = s
                break
            seen.add(s)
        assert got[k] == want
