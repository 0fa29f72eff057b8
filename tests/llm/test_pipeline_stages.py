"""Each stage of the corpus pipeline on a few rows made up here."""

import random

import pytest

import corpus_pipeline as pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, start string"


def prose(seed: int, size: int, letters: str = "abcdefghij") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with one benchmark item."""
    out = str(tmp_path_factory.mktemp("tables"))
    rows = [(1, prose(900, 40)), (2, None), (3, "")]
    spark.createDataFrame(rows, "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def kept(spark, folder, stage, rows) -> list:
    table = spark.createDataFrame([(i, t, "en", s, len(t or ""), "x") for i, t, s in rows], KIND)
    assert stage(spark, table.limit(0), folder).count() == 0
    result = stage(spark, table, folder)
    assert result.columns == table.columns
    return sorted((r.doc_id for r in result.collect()), key=lambda i: (i is not None, i))


def test_documents_without_a_known_language_go(spark, folder):
    rows = [(i, prose(i, 60), "a") for i in range(10)] + [(10, "12 34 !", "a"), (11, None, "b"), (12, "", None)]
    assert kept(spark, folder, pipeline.keep_known_languages, rows) == list(range(10))


def test_the_fullest_of_equal_texts_stays(spark, folder):
    rows = [(1, "a b", "a"), (2, "a  b\n", "b"), (3, "ab c", None), (4, None, "a"), (5, "", "a"), (None, "a b", "a"),
            (3, "ab c", None)]
    found = kept(spark, folder, pipeline.drop_exact_duplicates, rows)
    assert 2 in found and 1 not in found and (4 in found) != (5 in found) and None in found


def test_one_of_near_duplicates_stays(spark, folder):
    text = prose(1, 100)
    rows = [(1, text, "a"), (2, f"{text} more", "a"), (3, prose(2, 100), "a"), (4, None, "a"), (5, "", "a")]
    assert kept(spark, folder, pipeline.drop_near_duplicates, rows) == [1, 3, 4, 5]


def test_documents_with_benchmark_items_go(spark, folder):
    leak = f"{prose(3, 50)} {prose(900, 40).upper()} {prose(4, 50)}"
    rows = [(1, leak, "a"), (2, prose(5, 90), "a"), (3, None, "a"), (4, "", "a"), (None, prose(6, 50), "a")]
    assert kept(spark, folder, pipeline.drop_benchmark_leaks, rows) == [None, 2, 3, 4]


def test_sources_get_their_shares(spark, folder):
    rows = [(100 * k + i, prose(i, 50), source) for k, source in enumerate("ab") for i in range(60)]
    found = kept(spark, folder, pipeline.mix_to_weights, [*rows, (900, None, "a"), (901, "", None)])
    taken = [sum(i // 100 == k for i in found) for k in (0, 1)]
    # Sources weigh 1 and 2 and share all words.
    assert abs(taken[0] - 40) <= 1 and abs(taken[1] - 80) <= 1
    assert all(found.count(i) <= 3 for i in set(found)) and not {900, 901} & set(found)
