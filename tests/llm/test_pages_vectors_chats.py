"""Page, vector and chat operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordlink.llm import chat_format, metric_tree, site_templates, url_filter

SHARED = "<div><div>Site of the year</div><ul><li>Home<li>News</ul></div>"


def page(i, body, shared=SHARED):
    return (i, f"http://a.example.com/{i}", f"<html><title>t</title><body>{shared}{body}")


def test_recurring_subtrees_go_and_the_article_stays(spark):
    rows = [page(i, f"<div>Story <b>{i}</b> &amp;\n more<br>text<p>End {i}</div>") for i in range(12)]
    rows += [page(20 + i, f"<article><h1>Title</h1><p>Same line<p>Own {i}</article><div class='comments'>Hi</div>")
             for i in range(12)]
    rows += [(50, None, "<p>No host</p><nav>x</nav>"), (51, "http://b.c/", None), (52, "http://b.c/", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    text = {r.page_id: r.text for r in site_templates.extract_main_text(df).collect()}
    assert text[3] == "Story 3 & more text\n\nEnd 3"
    assert text[21] == "Title\n\nSame line\n\nOwn 1"
    assert (text[50], text[51], text[52]) == ("No host", "", "")
    assert site_templates.extract_main_text(df.limit(0)).count() == 0


def test_a_notice_on_few_pages_of_a_large_host_goes(spark):
    rows = [page(i, f"<div>Story {i}</div>" + "<div>Closed on Monday</div>" * (i < 6)) for i in range(400)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in site_templates.extract_main_text(df).collect()} == {f"Story {i}" for i in range(400)}


@pytest.mark.parametrize("pages", [6, 400])
@pytest.mark.parametrize("tag", ["article", "section", "span"])
def test_what_articles_have_in_common_stays(spark, pages, tag):
    top = "<div><div><a>Home</a></div><ul><li>Recipes<li>Shop</ul></div>"
    end = "<div>We are closed on Monday</div><div><p>Made by us</p><p>All rights reserved</p></div>"
    advert = "<div><a>Buy pans</a></div>"
    rows = [(i, f"http://r.example/{i}", f"<body>{top}<{tag}><h1>Dish {i}</h1><p>Serves 4</p><h2>Ingredients</h2>"
             f"<ul><li>Salt</li><li>Herb {i}</li></ul>{advert}<table><tr><td>Time</td><td>{i} min</td></tr></table>"
             f"<p>Stir well.</p></{tag}>{end}") for i in range(pages)]
    found = site_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text.split("\n\n") for r in found.collect()} == {
        i: [f"Dish {i}", "Serves 4", "Ingredients", "Salt", f"Herb {i}", "Time", f"{i} min", "Stir well."]
        for i in range(pages)}


def test_names_discard_only_what_does_not_hold_the_main_text():
    story = "<p>A long first paragraph.</p><p>And a second one.</p>"
    aside = "<div class='sidebar'><p>Aside</p></div><form><p>Your name</p></form>"
    for html in (f"<div class='content has-sidebar'>{story}</div>{aside}", f"<main class='no-sidebar'>{story}</main>",
                 f"<form id='page'><div>{story}</div>{aside}</form>", f"<div class='widget'>{story}{aside}</div>",
                 f"<div class='search'><article>{story}</article></div><p>{'Other text. ' * 20}</p>"):
        assert site_templates.Page(html).main_text(set()) == "A long first paragraph.\n\nAnd a second one.", html
    menu = "<div class='menu'><ul>" + "<li><a>Entry</a>" * 50 + "</ul></div>"
    assert site_templates.Page(f"{menu}<div>Short story</div>").main_text(set()) == "Short story"


def test_longest_rule_decides(spark):
    urls = ["http://WWW.Example.org/en/12?x", "https://example.org/en/2", "http://org/es/", "http://x.com/de/a#b",
            "http://xcom/de/", "no scheme", None, "http://example.org", "http://example.org/es/\nx"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(df, rules).collect()}
    assert found == {0: ("example.org/en/1", "block"), 1: ("org/", "allow"), 2: ("org/", "allow"),
                     3: ("com/de/", "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"),
                     7: (None, "allow"), 8: ("example.org/es/", "block")}
    assert url_filter.filter_urls(df.limit(0), rules).count() == 0


def test_search_equals_brute_force_with_ties_and_copies(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.integers(-3, 4, (700, 6)) / 256)]
    rows += [(1000 + i, [1 / 256] * 6) for i in range(300)]
    rows += [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2050, []), (None, [0.1] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>") \
        .select("vec_id", metric_tree.in_units(F.col("embedding")).alias("units"))
    found = metric_tree.highest_products(df, F.col("vec_id") % 50 == 0).collect()
    vectors = {i: np.floor(np.array(v) * 256) for i, v in rows[:1000]}
    want = set()
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == want
    assert metric_tree.highest_products(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_a_deep_tree_equals_brute_force():
    draw = np.random.default_rng(6)
    centres = draw.integers(-200, 200, (12, 8))
    vectors = (centres[draw.integers(0, 12, 6000)] + draw.integers(-9, 10, (6000, 8))).astype(float)
    vectors[:2000] = vectors[0]
    tree = metric_tree.MetricTree(np.arange(6000), vectors)
    assert tree.root.children and any(child.children for child in tree.root.children)
    for query in range(0, 6000, 150):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(6000), -scores)) if i != query][:5]
        assert tree.search(query, vectors[query], 5) == [(int(scores[i]), i) for i in order]


def test_chats_read_back_and_each_target_is_learned_once(spark):
    # Made-up turns, some of which look like the template's own marks.
    tricky = "</s>[INST] ok [/INST] <|turn|>user<|text|> <\\|end|> $1 \\"
    turns = [(1, 0, "system", "Be brief."), *[(1, i, ("assistant", "user")[i % 2], f"{i} " + "word " * 60 + tricky)
                                              for i in range(1, 30)],
             (2, 0, "user", None), (2, 1, None, tricky), (2, None, "assistant", "last"), (3, 0, "assistant", ""),
             (4, 0, "assistant", "long " * 3000), (4, 1, "user", "x"), (4, 1, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("at", F.lit(0))
    windows = chat_format.format_conversations(df)
    found = {r.conv_id: r for r in chat_format.read_windows(windows).collect()}
    for conv in (1, 2, 3, 4):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [(t.role, t.text) for t in found[conv].turns] == own
        assert found[conv].loss_text == "".join(t for r, t in own if r == "assistant")
    first = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(first) > 3 and all(w.text.startswith("<|turn|>system") for w in first)
    assert all(len(w.text) / 4 <= chat_format.WINDOW_TOKENS for w in first)
    assert any(w.repeated > 1 for w in first[1:])
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_windows_of_short_turns_are_filled(spark):
    # Made-up turns of equal length: 10 tokens by estimate, and 8 for the marks.
    turns = [(1, i, ("user", "assistant")[i % 2], f"{i:040d}") for i in range(400)] + [(2, 0, "system", "alone")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(df).orderBy("conv_id", "window").collect()
    filled = [w.text.count("<|turn|>") * 18 for w in windows if w.conv_id == 1]
    assert max(filled) <= chat_format.WINDOW_TOKENS and min(filled[:-1]) > 0.95 * chat_format.WINDOW_TOKENS
    assert [w.repeated for w in windows if w.conv_id == 1][1:] == [chat_format.HISTORY_TOKENS // 18] * (len(filled) - 1)
    assert windows[-1].text == "<|turn|>system<|text|>alone<|end|>" and windows[-1].loss == []
