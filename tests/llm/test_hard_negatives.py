"""Hard negatives against scores that are multiplied out."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import inner_products, mine_hard_negatives

KIND = "vec_id long, embedding array<float>, label int, planes string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = {
        i: (np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 20 - len(v)))), label)
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for anchor, (vector, label) in usable.items():
        if anchor % every:
            continue
        scores = {i: int(v @ vector) for i, (v, _) in usable.items()}
        ranked = sorted((i for i in usable if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if usable[i][1] == label][:5]:
            score = scores[positive]
            near = [i for i in ranked if usable[i][1] != label
                    and 30 * score <= 100 * scores[i] <= 90 * score][:10]
            found += [(anchor, positive, k, i, score, scores[i]) for k, i in enumerate(near, 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark):
    chance = random.Random(3)
    rows = [(i, [chance.gauss(0.1, 0.3) for _ in range(20)], chance.choice([0, 0, 0, 1, 2]), "x")
            for i in range(400)]
    rows += [(400 + i, rows[20][1], i % 3, "x") for i in range(60)]  # ties
    rows += [(500, None, 1, "x"), (510, [float("nan")] * 20, 1, "x"), (520, [float("inf")] * 20, 1, "x"),
             (530, [None] * 20, 1, "x"), (540, [0.5] * 20, None, "x"), (None, [0.5] * 20, 1, "x"),
             (550, [], 1, "x"), (560, [1.0, 2.0], 1, "x"), (570, [-90.0] * 20, 2, "x")]
    vectors = spark.createDataFrame(rows, KIND).repartition(3)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 10)


def test_tables_without_anchors_positives_or_rows(spark):
    two = spark.createDataFrame([(1, [1.0], 0, "x"), (2, [1.0], 1, "x")], KIND)
    assert mine_hard_negatives(two, F.col("vec_id") == 7).count() == 0
    assert mine_hard_negatives(two, F.col("vec_id") == 1).count() == 0
    assert mine_hard_negatives(two.limit(0), F.col("vec_id") == 1).count() == 0


def test_lookups_give_whole_products_for_large_and_negative_numbers():
    chance = np.random.default_rng(1)
    anchors = chance.integers(-(1 << 20), 1 << 20, (5, 16))
    others = chance.integers(-(1 << 20), 1 << 20, (300, 16))
    bits = (others[:, None, :] >> np.arange(21)[:, None]) & 1
    planes = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")
    assert (inner_products(anchors, planes) == others @ anchors.T).all()
