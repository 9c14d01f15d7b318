"""Scoring operators: held-out accuracy and defined results for odd rows. All texts are made up for the tests."""

import collections
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from eventlens.llm import cotraining, decontamination, language_id, likelihood_filter, page_text, queries, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label int"


def labelled(count: int, seed: int = 0) -> list[tuple]:
    """Documents in two invented languages; a tenth holds rude words, a fifth is symbol junk."""
    rng = random.Random(seed)
    syllables = {"aa": ["ba", "do", "ki", "lu", "me"], "bb": ["sch", "ung", "ver", "eit", "zu"]}
    rows = []
    for i in range(count):
        lang = rng.choice(["aa", "bb"])
        word = lambda lang=lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4)))
        words = [word() for _ in range(rng.randint(60, 150))]
        toxic, junk = rng.random() < 0.1, rng.random() < 0.2
        if toxic:
            words[5::20] = [rng.choice(["rudeword", "nastyword"]) for _ in words[5::20]]
        text = " ".join(w + "%%#" for w in words) if junk else " ".join(words).capitalize() + "."
        rows.append((i, text, lang, "s1", len(text), 0.0, int(toxic) + 2 * int(not junk)))
    return rows


ODD = [(901, None, None, None, None, None, None), (902, "", "aa", "", 0, 0.1, 0), (903, "123 45 !!", None, "s", 1, 0.1, 0), (904, "ba do " * 20000, "aa", "s", 1, 0.1, 0), (904, "ba do", "aa", "s", 1, 0.1, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(labelled(600) + ODD, SCHEMA).repartition(4).cache()


def test_toxicity_on_held_out_rows(spark, docs):
    train = docs.where("doc_id % 3 != 0 and doc_id < 900").selectExpr("text", "label % 2 as toxic")
    model = toxicity.train_toxicity(train)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).where("doc_id < 900").collect()}
    held = [r for r in labelled(600) if r[0] % 3 == 0]
    assert sum(rows[r[0]].predicted == r[6] % 2 for r in held) >= 0.97 * len(held)
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    one_class = toxicity.train_toxicity(train.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, one_class).where("predicted = 1").count() == 0


def test_languages_on_held_out_rows(spark, docs):
    model = language_id.train_languages(docs.where("doc_id % 3 != 0"))
    rows = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(rows[r[0]].lang_pred == r[2] for r in labelled(600) if r[0] % 3 == 0 and r[6] >= 2)
    assert [rows[i].lang_pred for i in (901, 902, 903)] == ["und"] * 3
    empty = language_id.train_languages(docs.limit(0))
    assert language_id.identify("text", empty, None) == ("und", 0.0)


def test_quality_views(spark, docs):
    views = cotraining.document_views(docs)
    labels = docs.where("doc_id % 2 = 0 and doc_id < 900").selectExpr("doc_id", "int(label >= 2) as quality")
    rows = {r.doc_id: r for r in cotraining.score_quality(views, cotraining.train_quality(views, labels)).collect()}
    held = [r for r in labelled(600) if r[0] % 2]
    assert sum(rows[r[0]].kept == (r[6] >= 2) for r in held) >= 0.98 * len(held)
    unlabelled = cotraining.score_quality(views, cotraining.train_quality(views, labels.limit(0)))
    assert unlabelled.where("not kept").count() == 0


def test_likelihood_filter_measures_equal_a_plain_count(spark, docs):
    trusted = docs.where("label >= 2 and doc_id % 2 = 0").select("doc_id")
    more = spark.createDataFrame([(905, "a b c\na b c\n\n a b c\n" * 40, None, None, None, None, None), (906, "x y z\x0bw x y z w q", None, None, None, None, None)], SCHEMA)
    rows = likelihood_filter.filter_documents(docs.union(more), likelihood_filter.likelihood_ratios(docs, trusted)).collect()
    texts = collections.defaultdict(list)
    for r in docs.union(more).collect():
        texts[r.doc_id].append(r.text or "")

    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = collections.defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i : i + 3])].append(i)
        covered = {p + k for places in at.values() if len(places) > 1 for p in places for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    for row in rows:
        assert tuple(row)[1:6] in [measures(t) for t in texts[row.doc_id]]
    good = {r[0]: r[6] >= 2 for r in labelled(600)}
    judged = [r for r in rows if r.doc_id in good and not r.base_failed]
    assert sum(r.kept == good[r.doc_id] for r in judged) >= 0.98 * len(judged)


def test_repeated_windows_are_told_apart_when_their_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(likelihood_filter, "_window_hash", lambda start, word: F.xxhash64(start, word) % 3 * (1 << 60))
    rng = random.Random(8)
    texts = [[rng.choice("abcdefgh") for _ in range(rng.randrange(60))] for _ in range(50)]
    rows = spark.createDataFrame([(i, words) for i, words in enumerate(texts)], "id long, words array<string>")
    for row in rows.select("id", likelihood_filter.repeated_window_words(F.col("words")).alias("found")).collect():
        windows = list(zip(*[texts[row.id][k:] for k in range(3)]))
        assert row.found == len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_every_good_document_counts_for_the_likelihood(spark, tmp_path):
    spark.range(50_000).selectExpr("id as doc_id", "concat('w', id % 25000, ' x', id % 25000) as text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(25_000).selectExpr("id as doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    scores = queries.likelihood_quality(spark, str(tmp_path)).selectExpr("min(score)", "max(score)").first()
    assert tuple(scores) == (0, 0)  # good documents have the same words as all


def test_no_python_on_the_likelihood_path(spark, docs):
    plan = likelihood_filter.filter_documents(docs, likelihood_filter.likelihood_ratios(docs, docs.limit(5).select("doc_id")))
    assert not re.search("Python|Pandas|Arrow", plan._jdf.queryExecution().executedPlan().toString()[:20000])


ITEM = "Then John has 5 apples and gives Sue 2 apples so how many apples has John left now"


def test_changed_benchmark_questions_are_found(spark):
    texts = [f"some words before it. {ITEM} and after", ITEM.replace("John", "Mary").replace("Sue", "Bob").replace("5", "17"), ITEM.replace("John left", "Tom left").replace("John has", "Mary has"), "nothing of that kind is in this text at all, only other words", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, ""), (7, ITEM)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in found) == [(0, 7, True), (1, 7, False)]
    assert decontamination.contaminated(docs.limit(0), items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def leaks(spark, texts, items):
    """Pairs of document and item number, with same_values, for made-up texts."""
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = decontamination.contaminated(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    return sorted((r.doc_id, r.item_id, r.same_values) for r in found)


def test_names_at_sentence_starts_can_change(spark):
    item = "Tom has 5 red apples. Ann has 3 green apples. Tom gives Ann 2 apples. How many apples has Tom now?"
    changed = item.replace("Tom", "Mary").replace("Ann", "Sue").replace("5", "17")
    assert leaks(spark, [item, changed, f"He said: {changed} And so on."], [item]) == [(0, 0, True), (1, 0, False), (2, 0, False)]


def test_each_occurrence_has_its_own_values(spark):
    sheet = " ".join(ITEM.replace("5", n).replace("John", name) for n, name in [("17", "Mary"), ("30", "Bob")])
    again = "and so then Ann has 3 red apples and so then Bob has 4 red apples and so then Cid has 5 red apples"
    other = again.replace("Ann", "Eve").replace("Bob", "Dan").replace("Cid", "Kim").replace("3", "8").replace("4", "9")
    longer = ITEM.replace("John", "Mary").replace("gives Sue", "gives little old Sue")
    assert leaks(spark, [sheet, other, f"{sheet} {ITEM}", f"{longer} {sheet}"], [ITEM, again]) == [(0, 0, False), (1, 1, False), (2, 0, True), (3, 0, False)]


def test_short_items_and_items_of_numbers(spark):
    items = ["Who wrote the play Hamlet?", "Continue the sequence 2, 4, 8, 16, 32, 64, 128", "Paris"]
    texts = [f"Here is one more question for all of you: {items[0]} Nobody knew.", f"And now {items[1]} and so on", "Name the capital of France.\r\n Paris \r\nRight.", items[1].replace("16", "17").replace("4,", "5,"), "A long trip from Rome to Paris and back again by train"]
    assert leaks(spark, texts, items) == [(0, 0, True), (1, 1, True), (2, 2, True)]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=a>Home</a><a href=b>More</a></nav>
<div class="ad">Buy this thing now.</div><%s><h1>A &amp; B</h1><p>The first <b>long</b> line of the story %d,<br>with a break.<p>The second
line of it, which says much more.</p></%s><section class="comments"><p>I liked this one a lot, thanks.</p></section>
<footer>&copy; somebody</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, "u", PAGE % ("article", i, "article")) for i in range(40)] + [(50, None, None), (51, "u", ""), (52, "u", "<p><<a b='"), (53, "u", PAGE % ('div class="x"', 53, "div"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in page_text.extract_pages(pages, page_text.train_pages(pages)).collect()}
    want = "A & B\n\nThe first long line of the story {}, with a break.\n\nThe second line of it, which says much more."
    assert all(got[i].text == want.format(i) and got[i].n_chars == len(want.format(i)) for i in [*range(40), 53])
    assert got[50].text == got[51].text == ""


def test_pages_without_head_end_tag_and_with_formulas():
    texts = lambda html: [b.text for b in page_text.page_blocks(html)]
    head = "<html><head><meta charset=utf-8><title>T</title><script>x</script><style>p{}</style>\n"
    assert texts(head + "<p>One<p>Two") == texts(head + "</head><body><p>One<p>Two") == ["One", "Two"]
    assert texts(head + "Bare <b>text</b>") == ["Bare text"]
    assert texts(head + "<a href=x>Link</a>") == ["Link"]
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    assert texts(f"<p>So {formula} holds.</p>") == ["So a=2 holds."]


def test_names_of_wrappers_do_not_hide_an_article():
    model = page_text.train_pages_from([page_text.page_blocks(PAGE % ("article", i, "article")) for i in range(60)])
    story = "<p>The first long line of the story, with a comma.</p><p>The second line of it, which says much more.</p>"
    want = "The first long line of the story, with a comma.\n\nThe second line of it, which says much more."
    menu, comments = "<nav><a href=a>Home</a></nav>", "<div class='comments'><p>I liked this one a lot, thanks.</p></div>"
    for start, end in [("<main class='with-sidebar'>", "</main>"), ("<article class='post social-news'>", "</article>"), ("<div class='nav-open'>", "</div>"), ("<div class='x'>", "</div>")]:
        assert page_text.main_text(f"<body>{start}{story}{end}</body>", model) == want, start
        assert page_text.main_text(f"<body>{menu}{start}{story}{end}{comments}</body>", model).startswith(want), start
    assert "liked" not in page_text.main_text(f"<body>{menu}<main class='with-sidebar'>{story}</main>{comments}</body>", model)


def test_deeply_nested_pages_take_time_in_proportion():
    html = "".join(f"<div class='a{i % 7}'>Line {i} of the page" for i in range(60_000))
    start = time.perf_counter()
    blocks = page_text.page_blocks(html + "</x>" * 60_000)
    assert len(blocks) == 60_000 and blocks[0].tags is blocks[-1].tags
    assert time.perf_counter() - start < 30
