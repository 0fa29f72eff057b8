"""Corpus operators against brute force, on small rows made up here."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    decontamination, exact_duplicates, fuse_filter, language_id, language_model, mixing,
    near_duplicates, page_text, repeated_passages, secret_scan, toxicity,
)
from tessera.operators.graph import components

DOC = "doc_id long, text string, lang string, source string, anchor string"


def prose(seed: int, size: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(size)]


@pytest.fixture(scope="module")
def rows():
    base, chance = prose(0, 200), random.Random(1)
    texts = [None, "", " \t\n", "one", "one two three", "ONE  two\nthree", " ".join(prose(9, 6000))]
    texts += [" ".join(base)] * 3 + ["\n".join(base)]
    for _ in range(25):
        words = list(base)
        for _ in range(chance.randint(1, 12)):
            words[chance.randrange(200)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(prose(50 + i, 30) + base[40:120] + prose(80 + i, 30)) for i in range(6)]
    # The last column has the name of a column that operators use themselves.
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"))
             .collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)}


def test_near_duplicates_match_brute_force(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and 100 * len(one & other) >= 75 * len(one | other):
                    label[a] = min(label[a], label[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_similar_pairs_are_found_among_thousands_with_the_same_boilerplate(spark):
    # Any two texts share 170 words, too few for a link; pairs share some more.
    shared, texts = prose(0, 170), []
    for i in range(30):
        both = prose(1000 + i, 14)
        texts += [" ".join(shared + both + prose(2000 + 2 * i + k, 20)) for k in (0, 1)]
    texts += [" ".join(shared + prose(5000 + i, 34)) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = near_duplicates.near_duplicate_groups(docs).where("NOT kept").collect()
    assert {r.doc_id: r.component_id for r in got} == {2 * i + 1: 2 * i for i in range(30)}


def test_exact_duplicates_match_grouping(docs, rows, empty):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(key.encode()).hexdigest())
            for key, g in groups.items() for _, i in g}
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert exact_duplicates.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5000])
def test_fuse_filter_never_misses(size):
    keys = np.random.default_rng(size).integers(0, 1 << 63, size, dtype=np.uint64)
    blob = fuse_filter.build(np.concatenate([keys, keys]))
    assert fuse_filter.contains(blob, keys).all()
    others = np.random.default_rng(99).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    assert fuse_filter.contains(blob, others).mean() < 0.01


def test_repeated_passages_match_brute_force(docs, rows, empty):
    first, want = {}, {}
    for i, text, *_ in rows:
        words = (text or "").split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if first.get(w, i) < i for j in range(50)}
        for window in windows:
            first.setdefault(window, i)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == [i for i, *_ in rows]
    source = {i: name for i, _, _, name, _ in rows}
    assert sum({source[r.doc_id]: r.target for r in got}.values()) == pytest.approx(
        sum(r.size for r in got))
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(empty).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), ("c", 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 700.0, "b": 30.0, "c": 270.0}


# Made-up credentials for the test.
SECRETS = 'a é password = "hunter2hunter2" token:short secret=token=abcdefgh9 AKIA' + "Q" * 14 + " " + "0a" * 20


def test_secret_spans_and_ledger(spark):
    versions = spark.createDataFrame(
        [("x", SECRETS), ("y", SECRETS), ("y", SECRETS), ("z", None), (None, "clean"), ("w", "")],
        "path string, text string")
    ledger = secret_scan.scan_unseen(versions).cache()
    found = secret_scan.findings_by_path(versions, ledger).collect()
    assert len(found) == 6
    spans = {r.path: [SECRETS[f.start : f.end] for f in r.findings] for r in found}
    assert spans["x"] == spans["y"] == ['password = "hunter2hunter2', "secret=token=abcdefgh9",
                                        "AKIA" + "Q" * 14, "0a" * 20]
    assert spans["z"] == spans["w"] == spans[None] == []
    again = versions.union(spark.createDataFrame([("n", "new " + SECRETS)], versions.schema))
    fresh = secret_scan.scan_unseen(again, ledger)
    assert fresh.select("blob").distinct().count() == 1
    assert fresh.count() == len(secret_scan.RULES)


def test_leaks_with_edits_are_found(spark):
    items = [(i, " ".join(prose(500 + i, 40))) for i in range(20)] + [(99, "too short"), (98, None)]
    texts, want, chance = [], set(), random.Random(3)
    for i, text in items[:20]:
        for edits in (0, 2, 4):
            words = text.split()
            for _ in range(edits):
                at = chance.randrange(len(words))
                words[at : at + 1] = chance.choice([[], ["new"], [words[at], "more"]])
            want.add((len(texts), i))
            texts.append(" ".join(prose(700 + len(texts), 90) + words + prose(900 + i, 50)).upper())
    clean = [None, "", "too long", " ".join(prose(5, 3000))]
    docs = spark.createDataFrame(list(enumerate([*texts, *clean])), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found <= want and len(found) >= 0.95 * len(want)
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_are_found_wherever_the_edits_are(spark):
    items = [(i, " ".join(prose(500 + i, 50))) for i in range(10)] + [(10, " ".join(prose(3, 8)))]
    texts, want, chance = [], set(), random.Random(6)
    for i, text in items:
        words = text.split()
        most = len(words) // 4
        scattered = chance.sample(range(len(words)), most) if i < 10 else [2, 5]
        for places in (range(most), range(len(words) - most, len(words)), scattered):
            changed = ["new" if k in places else word for k, word in enumerate(words)]
            want.add((len(texts), i, most))
            texts.append(" ".join(prose(700 + len(texts), 90) + changed + prose(900 + i, 50)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == want


def test_short_items_are_found_word_for_word(spark):
    items = {n: prose(300 + n, n) for n in range(1, 9)}
    texts = [prose(400 + n, 5 * n) + item + prose(450 + n, 20) + item for n, item in items.items()]
    texts += [[w for w in item if w != item[1]] + ["new"] for item in list(items.values())[1:7]]
    docs = spark.createDataFrame(
        [(i, " ".join(t).upper(), 1, "x") for i, t in enumerate(texts)],
        "doc_id long, text string, item_id int, start string")
    bench = spark.createDataFrame(
        [(n, " ".join(t)) for n, t in items.items()] + [(50, ""), (51, None), (52, " \n")], "item_id long, text string")
    found = sorted(tuple(r) for r in decontamination.benchmark_leaks(docs, bench).collect())
    places = [
        (i, n, min(k for k in range(len(t)) if t[k : k + n] == item), 0, n)
        for i, t in enumerate(texts) for n, item in items.items() if n < 8
        if any(t[k : k + n] == item for k in range(len(t)))
    ]
    assert [r for r in found if r[1] < 8] == sorted(places)
    assert (7, 8, 40, 0, 8) in found
    assert decontamination.benchmark_leaks(docs.limit(0), bench).count() == 0


def test_places_are_exact_with_added_and_lost_words(spark):
    item, before = prose(1, 40), prose(2, 30)
    changed = [item[:10] + ["new", "new"] + item[10:], item[:10] + item[13:]]
    docs = spark.createDataFrame(
        [(i, " ".join(before + words + before)) for i, words in enumerate(changed)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.start, r.edits) for r in found) == [(0, 30, 2), (1, 30, 3)]


PAGE = ("<html lang=en><head><title>T</title><script>var a='</p>'</script></head><body>"
        "<div class=top>Site name</div><nav>Menu {i}</nav>%s<div class=ads>Buy {i}</div>"
        "<footer>End {i}</footer></body>")


def test_pages_give_their_varying_or_marked_text(spark):
    marked = PAGE % ("<article><h1>Head &amp; {i}</h1><p>Some <b>bo</b>ld<p>text&lt; {i}"
                     "<div class=box>Read us daily</div></article>")
    plain = PAGE % "<div class=x><p>Story {i}<p>of day</div><div class=comments>Nice {i}</div>"
    pages = [(i, "http://a.example.com/", marked.format(i=i)) for i in range(5)]
    pages += [(10 + i, "http://b.example.com/", plain.format(i=i)) for i in range(5)]
    pages += [(20, None, None), (21, "", ""), (22, "bad", "<p>open <!-- cut")]
    got = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {i: f"Head & {i} Some bold text< {i} Read us daily" for i in range(5)}
    want |= {10 + i: f"Story {i} of day" for i in range(5)} | {20: "", 21: "", 22: "open"}
    assert got == want


def test_articles_keep_what_they_share_and_parts_named_after_their_subject(spark):
    page = ("<body><div class=top>Site name</div><article><h2>Ingredients</h2><p class=byline>By Ann Lee</p>"
            "<p>Take {} eggs</p><div class='share-price'>Up 3 %</div><section id=search>Search parties</section>"
            "<nav>Menu</nav><div class=comment-list>Nice</div><span class=ad>Buy</span></article></body>")
    rows = [(i, "http://a.example.com/", page.format(i), "x") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert got == {i: f"Ingredients By Ann Lee Take {i} eggs Up 3 % Search parties" for i in range(5)}
    assert page_text.extract_pages(pages.limit(0)).count() == 0


def test_only_the_constant_text_of_a_place_is_removed(spark):
    page = "<body><div class=top>{}</div><div class=x>Story {}</div></body>"
    other = "<body><div class=low>Imprint</div><div class=y>Report {}</div></body>"
    pages = [page.format("Own heading" if i % 20 == 0 else "Site name", i) for i in range(200)]
    pages += [other.format(i) for i in range(200, 204)]
    rows = [(i, "http://a.example.com/", text) for i, text in enumerate(pages)]
    got = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Own heading Story {i}" if i % 20 == 0 else f"Story {i}" for i in range(200)}
    assert got == want | {i: f"Report {i}" for i in range(200, 204)}


@pytest.mark.parametrize(("page", "want"), [
    ("<div>Site</div><div class=has-sidebar><nav>Menu</nav><article>The story</article>"
     "<div class=sidebar>More</div></div>", "The story"),
    ("<form><nav>Menu</nav><div>The story</div><footer>End</footer></form>", "The story"),
    ("<div class=has-sidebar><p>The story</p><div class=ads>Buy</div></div>", "The story"),
    ("<p>The story</p><div class=comments><article>Nice</article></div>", "The story"),
    ("<article>The story</article><aside><article>Another longer story</article></aside>", "The story"),
])
def test_content_within_elements_named_like_boilerplate(page, want):
    assert page_text.main_text(f"<body>{page}</body>") == want


def test_language_evidence(spark):
    known = [(" ".join(prose(i, 50)), "aa") for i in range(20)]
    known += [(" ".join(prose(i, 50)).translate(str.maketrans("abcdefghij", "qrstuvwxyz")), "bb")
              for i in range(20)]
    model = language_id.train_languages(spark.createDataFrame(known, "text string, lang string"))
    items = [(i, text, None, "org", "h") for i, (text, _) in enumerate(known)]
    items += [(90, "12 34", None, None, None), (91, None, "aa", "org", "h")]
    shape = "id long, text string, declared string, suffix string, host string"
    frame = spark.createDataFrame(items, shape)
    got = {r.id: r.language for r in language_id.identify_languages(frame, model).collect()}
    assert got == {i: lang for i, (_, lang) in enumerate(known)} | {90: None, 91: None}
    assert {r.language for r in language_id.identify_languages(frame, {}).collect()} == {None}


def katz(training: list[list[str]]):
    """Probability of a word after another (or None), by the definition."""
    words = Counter(w for text in training for w in text)
    pairs = Counter(p for text in training for p in zip(text, text[1:], strict=False))
    of_words = language_model.good_turing(Counter(words.values()))
    of_pairs = language_model.good_turing(Counter(pairs.values()))
    total = sum(words.values())

    def own(count, factors):
        return count * (factors[count] if count <= language_model.RELIABLE else 1)

    freed = 1 - sum(own(c, of_words) for c in words.values()) / total
    spare = 0 if freed > 1e-9 else 1 / (total + 1)
    once = max(1, sum(c == 1 for c in words.values()))

    def single(word):
        return own(words[word], of_words) / total * (1 - spare) if word in words else max(freed, spare) / once

    def chance(before, word):
        known = {b: own(c, of_pairs) for (a, b), c in pairs.items() if a == before}
        if not known:
            return single(word)
        left = max(1 - sum(known.values()) / words[before], 1 / (words[before] + 1))
        if word in known:
            return known[word] / sum(known.values()) * (1 - left)
        return single(word) * left / (1 - sum(map(single, known)))

    return chance, [*words, *(f"never seen {i}" for i in range(once))]


@pytest.mark.parametrize("head", [0, 40, 1 << 20])
def test_language_model_matches_its_definition(spark, head):
    chance = random.Random(4)
    vocabulary = prose(77, 300)
    texts = [" ".join(chance.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=60)) for _ in range(60)]
    texts += [None, "", "unknown words " * 3, vocabulary[0].upper()]
    split = [[*(t or "").lower().split(), "</s>"] for t in texts]
    after, words = katz([t for i, t in enumerate(split) if i % 4])
    for before in (None, vocabulary[0], vocabulary[9], "unknown"):
        assert sum(after(before, w) for w in words) == pytest.approx(1)
    want = {i: sum(np.log10(after(a, b)) for a, b in zip([None, *t], t, strict=False))
            for i, t in enumerate(split)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = language_model.score_texts(docs, F.col("doc_id") % 4 == 0, head).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx(want)


def test_language_model_keeps_no_words_in_its_plan(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "concat('some words of text ', id % 3) AS text")
    plan = language_model.score_texts(docs, F.col("doc_id") % 4 == 0)._jdf.queryExecution().toString()
    # Rows inside a plan lie in the driver, once for each copy of the plan.
    assert "LocalRelation" not in plan and "LocalTableScan" not in plan and "LogicalRDD" not in plan


def test_language_model_builds_no_table_of_frequent_words_in_the_driver(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "concat('some words of text ', id % 3) AS text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = language_model.score_texts(docs, F.col("doc_id") % 4 == 0)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_language_model_counts_match(docs, rows, empty):
    held = F.col("doc_id") % 5 == 1
    got = {r.doc_id: r for r in language_model.score_texts(docs, held).collect()}
    seen = [w for i, t, *_ in rows if i % 5 != 1 for w in [*(t or "").lower().split(), "</s>"]]
    for i, text, *_ in rows:
        words = [*(text or "").lower().split(), "</s>"]
        assert (got[i].n_tokens, got[i].train_tokens) == (len(words), len(seen))
        assert got[i].n_known == sum(w in set(seen) for w in set(words) for _ in range(words.count(w))) \
            if len(words) < 500 else True
        assert got[i].score <= 0
    assert language_model.score_texts(empty, held).count() == 0


def test_toxic_spellings_are_learnt(spark, empty):
    # Made-up words stand for insults.
    texts = []
    for i in range(400):
        words = prose(i, 60)
        if i % 4 == 0:
            words[i % 60] = random.Random(i).choice(["zorkish", "zorked", "zorks"])
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(table, table.where("doc_id < 300")).where("doc_id >= 300")
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scores.collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, table).collect())
    assert toxicity.score_toxicity(odd, table.limit(0)).count() == 3
