"""Corpus operators against brute force, over small rows made up for the tests, odd rows included."""

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lapwise.llm import contamination, html_text, language, mixing, passages, quality, search, sharding, simhash, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, component string"
WORDS = {
    "en": "the of and river stone walked under bright house window quiet morning letter garden".split(),
    "de": "der die und fluss stein ging unter helles haus fenster stiller morgen brief garten".split(),
}


def made_up_documents() -> list[tuple]:
    """Random prose in two languages with copies, near copies, shared passages, and odd rows; all invented."""
    rng = random.Random(5)
    prose = [(lang, [rng.choice(WORDS[lang]) + str(rng.randrange(40)) * (rng.random() < 0.5)
                     for _ in range(rng.choice([3, 40, 90, 300]))]) for lang in ("en", "de") for _ in range(30)]
    shared = prose[3][1][:60]
    texts = [(lang, " ".join(words)) for lang, words in prose]
    texts += [("en", texts[5][1])] * 6 + [("en", texts[5][1] + " Extra"), ("de", " ".join(prose[40][1] + shared))]
    texts += [("en", " ".join(["again"] * 80)), ("en", "LOUD Words\tand\x0blines\n\n é É ß")]
    texts += [(None, None), ("en", ""), (None, "  \n"), ("de", "12 34 !!"), ("en", None)]
    rows = [(i, text, lang, rng.choice(["a", "b", "a", None]), len(text or ""), 1, "x")
            for i, (lang, text) in enumerate(texts)]
    return rows + [rows[7], (None, "the river walked", "en", "a", 16, 1, "x"), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], p, ids[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r[0], r[1] % (1 << 64), r[2]) for r in found) == expected
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays_without_usable_ids(spark):
    texts = [" ".join(random.Random(i).choices(WORDS["en"] + WORDS["de"], k=60)) for i in range(6)]
    ids = [None, None, None, 7, 7, 8]
    rows = [(i, t) for i, t in zip(ids, texts)] * 2 + [(9, texts[0]), (None, texts[5]), (7, texts[5])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(zip([9, None, None, 7, 7, 7], texts))


def test_repeated_passages_match_counting_every_window(docs, rows, nothing):
    texts = [(r[1] or "").encode().split() for r in rows]
    counts = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for row, words in zip(rows, texts):
        gone = {i + j for i in range(len(words) - 34) if counts[tuple(words[i:i + 35])] > 1 for j in range(35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected[row[0], len(words), len(gone), kept] += 1
    assert Counter(map(tuple, passages.remove_repeats(docs, F.col("text")).collect())) == expected
    assert passages.remove_repeats(nothing, F.col("text")).count() == 0


def test_contamination_matches_every_window(spark, docs, rows, nothing):
    items = [(1, " ".join(rows[3][1].split()[5:30])), (2, rows[0][1]), (3, None), (4, "!"), (2, rows[0][1]), (5, "LOUD, words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    expected = Counter()
    for row in rows:
        own, hit, found = words(row[1]), set(), set()
        for item_id, text in items:
            item = words(text)
            size = min(13, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == item[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(item_id)
        expected[row[0], len(own), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(own)] += 1
    result = contamination.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"])), r.contaminated) for r in result) == expected
    assert contamination.contamination(nothing, benchmark).count() == 0
    assert contamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0 or contaminated").count() == 0


@pytest.mark.parametrize("broadcast", [8 << 20, 0])
def test_contamination_by_very_long_and_common_items(spark, monkeypatch, broadcast):
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast)
    rng = random.Random(3)
    long = [rng.choice(WORDS["en"]) + str(rng.randrange(500)) for _ in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(long[9_000:9_020] + ["other"] * 30)), (2, "of " * 30_000 + "end"), (3, "clean words"),
                                  (4, " ".join(long))], "doc_id long, text string")
    items = spark.createDataFrame([("long", " ".join(long)), ("of", "of")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in contamination.contamination(docs, items).collect()}
    assert found == {1: (50, 20, ["long"]), 2: (30_001, 30_000, ["of"]), 3: (2, 0, []), 4: (20_000, 20_000, ["long"])}


def test_proximity_matches_find_reordered_and_changed_passages(spark):
    item = "seven quiet boats drifted past an empty harbour while grey gulls circled over cold water".split()
    changed = item[:5] + ["some"] + item[6:11] + ["flew"] + item[12:]
    texts = ["before " * 9 + " ".join(changed) + " after" * 9, " ".join(item[7:] + item[:7]), " ".join(item[:4] + ["x"] * 40 + item[4:8]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(item)), ("b", "quiet"), ("c", None)], "item_id string, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.proximity_matches(docs, benchmark).collect()} == {(0, "a"), (1, "a")}


def test_mix_comes_near_its_targets(docs, rows, nothing):
    sized, plan = mixing.plan_mix(docs)
    plan = {r.source: r for r in plan.collect()}
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len((row[1] or "").encode().split())
    assert {s: r.source_size for s, r in plan.items()} == dict(sizes)
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * sum(sizes.values()))
    largest = max(r.size for r in sized.collect())
    taken = Counter()
    for row in mixing.mix(docs).collect():
        taken[row.source] += len((row.text or "").encode().split())
    assert all(abs(taken[s] - r.target) <= largest for s, r in plan.items())
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(nothing).count() == 0


def test_shards_are_even_and_numbered(docs, rows, nothing):
    found = sharding.shard(docs, 4).collect()
    data = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.checksum) for r in found) == data
    weights = [sum(r["size"] for r in found if r.shard == s) for s in range(4)]
    assert max(weights) - min(weights) <= 3 * max(r["size"] for r in found)
    for s in range(4):
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard(nothing).count() == 0


def test_languages(docs, rows, nothing):
    model = language.fit(docs.select("text", "lang"))
    found = docs.select("text", "lang", language.predict(F.col("text"), model).alias("p")).collect()
    for r in found:
        if not re.search(r"[^\W\d_]", r.text or ""):
            assert (r.p.lang, r.p.score, r.p.rejected) == ("und", 0.0, True)
    long = [r for r in found if r.lang and len(r.text or "") > 100]
    assert sum(r.lang == r.p.lang for r in long) >= 0.95 * len(long)
    untaught = docs.select(language.predict(F.col("text"), language.fit(nothing.select("text", "lang"))).alias("p"))
    assert untaught.where("p.lang != 'und' or not p.rejected").count() == 0


def test_texts_in_an_unlearned_language_are_rejected(spark, data_root):
    prose = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 200").select("text", "lang")
    model = language.fit(prose.where("lang != 'es'"))
    start = F.regexp_extract("text", r"^\s*(\S+\s+\S+\s+\S+)", 1)
    found = {r.foreign: r for r in prose.groupBy((F.col("lang") == "es").alias("foreign")).agg(
        F.avg(language.predict(F.col("text"), model)["rejected"].cast("int")).alias("whole"),
        F.avg(language.predict(start, model)["rejected"].cast("int")).alias("short")).collect()}
    assert found[True].whole > 0.95
    assert found[False].whole < 0.01 and found[False].short < 0.02


def test_copies_neither_fill_nor_empty_the_language_sample(spark):
    copied = [(lang, f"{lang} text {i % 3}") for lang in ("aa", "bb", "cc", "dd") for i in range(60)]
    many = [("ee", f"ee text {i}") for i in range(50)] + [("ee", "ee text 7")] * 200
    labelled = spark.createDataFrame(copied + many, "lang string, text string")
    for most in (1, 5):
        sample = language.distinct_sample(labelled.select("lang", F.col("text").cast("binary").alias("data")), most).collect()
        assert len(set(sample)) == len(sample)
        assert Counter(r.lang for r in sample) == {lang: min(3, most) for lang in ("aa", "bb", "cc", "dd")} | {"ee": most}
    assert set(language.fit(labelled, sample_per_language=5).languages) == {"aa", "bb", "cc", "dd", "ee"}


def test_quality(spark, docs, rows, nothing):
    shouted = [(1000 + i, (r[1] or "x").upper() + "!!", *r[2:]) for i, r in enumerate(rows)]
    both = docs.unionByName(spark.createDataFrame(shouted, SCHEMA))
    labels = both.where("doc_id is not null and text != ''").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    scores = quality.quality_scores(both, labels.where("doc_id % 3 != 0")).where("doc_id % 3 = 0").collect()
    good = [r.score for r in scores if r.doc_id < 1000 and rows[r.doc_id][1]]
    poor = [r.score for r in scores if r.doc_id >= 1000]
    assert np.mean(np.array(good)[:, None] > np.array(poor)[None, :]) > 0.9
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(nothing, labels).count() == 0


def test_search_matches_full_scores_and_skips_blocks(spark):
    rng = np.random.default_rng(3)
    centers = rng.integers(-200, 200, (8, 6))
    vectors = [(int(i), (centers[i // 40] + rng.integers(-9, 9, 6)).tolist()) for i in range(320)]
    table = spark.createDataFrame(vectors + [(500, None), (501, [1]), (60, vectors[60][1])], "vec_id long, vector array<long>")
    found = search.top_matches(table, F.col("vec_id") % 50 == 0).collect()
    every = [(i, v) for i, v in vectors] + [(60, vectors[60][1])]
    for query in range(0, 320, 50):
        best = sorted(((int(np.dot(vectors[query][1], v)), -i) for i, v in every if i != query), reverse=True)[:5]
        got = sorted((r["rank"], r.score, -r.vec_id) for r in found if r.query_id == query)
        assert [(s, i) for _, s, i in got] == best
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), (None,), ([-0.001, 0.5],)], "e array<float>")
    assert [r[0] for r in odd.select(search.quantized(F.col("e"))).collect()] == [None, None, None, [-1, 128]]


def test_url_rules_and_trees(spark):
    made_up = [f"http://w{i}.site{i}.org/a/{i}" for i in range(60)] + [f"http://cheap-pills-{i}.org/?a={i}" for i in range(60)]
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.com/en/x?y", "http://a.example.com/en", "http://b.net/fr/#z"]
    pages = spark.createDataFrame(list(enumerate(made_up + odd)), "page_id long, url string")
    labelled = pages.select("url", urls.unwanted_host(urls.host_of(F.col("url"))).alias("label"))
    found = {r.page_id: r for r in urls.judge_urls(pages, labelled).collect()}
    assert [found[i].verdict for i in range(120)] == ["allow"] * 60 + ["block"] * 60
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(120, 127)] == [
        ("", "", None), ("", "", None), ("", "", None), ("", "", None), ("www.example.com", "/en/x", "www.example.com/en/"),
        ("a.example.com", "/en", "com/"), ("b.net", "/fr/", "net/fr/")]
    assert urls.judge_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_main_text(spark):
    page = ('<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href="/">Home</a></nav>'
            '<div class="ad">Buy many of these very good things today</div><article><h1>One &amp; two</h1>'
            "<p>Thr<b>ee</b>\n four<br>five<p>six</article><section class='comments'><p>I like this very much indeed"
            "</section><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain &lt;words"), (5, "<p"), (6, "<!-- x")],
                                  "page_id long, html string")
    weights = html_text.fit(pages)
    texts = pages.select(html_text.main_text(F.col("html"), weights)).collect()
    assert [r[0] for r in texts] == ["One & two Three four five six", "", "", "plain <words", "", ""]


def learned_weights():
    """Weights of pages that have links, lists and divs only outside their article."""
    page = ("<body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav><div class='ad'>Buy now</div>"
            "<article><h1>Title of it</h1><p>" + "some words of text " * 30 + "</p></article><footer>us</footer></body>")
    counts = Counter()
    for kind, name, inside, count in html_text.occurrences(page):
        counts[kind, name, inside] += 200 * count
    return html_text.learn_weights(counts)


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_keeps_links_lists_and_text_around_adverts(element):
    content = ("<h1>Short title</h1><p>Opening words with <a href='/x'>one link</a> and more.</p>"
               "<div class='ad'><p>" + "buy this " * 200 + "</p><a href='/y'>Shop</a></div>"
               "<div>A part of its own</div><ul><li>Salt</li><li>Two <a href='/z'>eggs</a></li></ul><p>The <a href='/e'>end</a></p>")
    page = f"<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><{element}>{content}</{element}><footer>us</footer></body>"
    assert html_text.extract(page, learned_weights()) == (
        "Short title Opening words with one link and more. A part of its own Salt Two eggs The end")


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar menu"><article><h2>Head</h2><p>Text of it</p></article></body>',
    '<body><div class="header-fixed"><div><h2>Head</h2><p>Text of it</p></div></div></body>',
    '<body><div class="widget"><form><article class="post comments-open"><h2>Head</h2><p>Text of it</p></article></form></div></body>',
    '<body><main id="navigation"><h2 class="section-header">Head</h2><p>Text of it</p></main></body>',
    '<body><article><h2>Head</h2><p>Text of it</p></article><div class="comments"><article>I like it very much'
    + " indeed" * 30 + "</article></div></body>",
])
def test_names_around_the_text_do_not_hide_it(page):
    assert html_text.extract(page, learned_weights()) == "Head Text of it"


@pytest.mark.parametrize("markup, text", [
    ("<p class=don't>It stays.</p><p>So does 'this'.</p>", "It stays. So does 'this'."),
    ("<p title='a > b' data-x=\"</p>\">Quoted</p><p title=\"open>End</p>", "Quoted End"),
    ("<p>foo<img src='x.png'>bar <img>baz</p>", "foobar baz"),
])
def test_odd_markup_keeps_the_text(markup, text):
    for page in (f"<article>{markup}</article>", f"<body>{markup}</body>"):
        assert html_text.extract(page, learned_weights()) == text


def test_unmarked_menus_are_left_out():
    menu = "<div><a href='/'>Home</a> <a href='/n'>All news</a> <a href='/c'>Contact us</a></div>"
    text = "<div><p>Text that says <a href='/x'>something</a> of its own.</p><ul><li><a href='/s'>One source</a></li></ul></div>"
    assert html_text.extract(f"<body>{menu}{text}{menu}</body>", learned_weights()) == "Text that says something of its own. One source"
    assert html_text.extract(f"<article>{text}{menu}</article>", learned_weights()).endswith("One source Home All news Contact us")


def test_time_grows_with_the_page_alone():
    for tags in ("<font>", "<div class='x'>", "</b><font>", "<main>"):
        started = time.process_time()
        assert html_text.extract(f"<p>{'word ' * 9}{tags * 100_000}", learned_weights()) == " ".join(["word"] * 9)
        assert time.process_time() - started < 20


def test_pipeline_keeps_clean_documents(spark, docs, data_root, nothing):
    stages = dict(corpus_pipeline.STAGES)
    folder = f"{data_root}/sf0.001"
    kept = stages["language"](spark, docs, folder)
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
    single = stages["near_duplicates"](spark, docs, folder)
    assert single.groupBy("text").count().where("text is not null and count > 1").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert set(stage(spark, nothing, folder).columns) >= set(SCHEMA.replace(",", "").split()[::2])


def test_stages_keep_columns_that_share_their_own_names(spark, docs, data_root, nothing):
    own = ["row_key", "row", "id", "key", "words", "mix_time", "mix_of", "fingerprint", "place", "bad_key"]
    named = docs.select("*", *[F.lit(f"own {c}").alias(c) for c in own])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, named, f"{data_root}/sf0.001")
        assert result.columns[:len(named.columns)] == named.columns, name
        assert set(map(tuple, result.select(*own).distinct().collect())) == {tuple(f"own {c}" for c in own)}, name
