"""Counts against brute force, and verdicts on texts of known make."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.quality_rules import jensen_shannon, judge_quality, language_references

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, lang string, word long"


def written(seed: int, size: int, letters: str) -> str:
    """A text in a made-up language whose short words are the most common."""
    chance = random.Random(seed)
    common = [letters[i] + letters[i + 1] for i in range(6)]
    return " ".join(
        chance.choice(common) if chance.random() < 0.5 else "".join(chance.choices(letters, k=7)) + "." * (i % 9 == 0)
        for i in range(size)
    )


@pytest.fixture(scope="module")
def rows():
    good = [written(i, 60 + 20 * i, "abcdefgh" if i % 2 else "mnopqrst") for i in range(40)]
    odd = [None, "", " \n\t\n ", "one two", "a b c a b c\na b c\n\na b c\n", "é\x0bü\x0c* |\r\nx",
           "same words again " * 40, " ".join(good[30].split()[:40]) + "\n" + written(7, 9000, "abcdefgh")]
    bad = [re.sub(r"(\w+)", r"\1###", good[9]), good[9].upper(),
           " | ".join(written(99, 300, "zyxwvutsrq").split())]
    texts = good + odd + bad
    return [(i, t, [None, "one"][i % 2] if i >= 40 else ["two", "one"][i % 2], 1) for i, t in enumerate(texts)]


def counted(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_match_brute_force_and_only_odd_texts_fail(spark, rows):
    docs = spark.createDataFrame(rows, KIND).repartition(3)
    references = language_references(docs)
    assert [r.lang for r in references] == ["one", "two"]
    got = {r.doc_id: r for r in judge_quality(docs, references).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: counted(t) for i, t, *_ in rows}
    assert all(got[i].kept and got[i].reference == rows[i][2] for i in range(40))
    assert got[47].kept and not any(got[i].kept for i in (*range(40, 47), 48, 49, 50))
    assert not got[48].base_failed and not got[49].base_failed


def test_empty_tables_and_missing_references(spark, rows):
    docs = spark.createDataFrame(rows, KIND)
    assert language_references(docs.limit(0)) == []
    assert judge_quality(docs.limit(0), language_references(docs)).count() == 0
    assert all(r.kept != r.base_failed and r.reference is None for r in judge_quality(docs, []).collect())


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    shares = np.array([[0.5, 0.5, 0], [0, 0, 1.0]])
    assert jensen_shannon(shares, shares[0]) == pytest.approx([0, 1])
