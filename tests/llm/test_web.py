"""Tests for main-text extraction and URL filtering, using synthetic pages and hosts."""

import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tests.llm.corpus import generate_text, with_conflicting_columns, words
from tests.support import get_data_dir, make_df, physical_plan, rows, write_tables
from tonewatch.llm.queries import URL_RULES, page_texts, url_verdicts
from tonewatch.llm.urls import (
    ABUSE_WORDS,
    evaluate_url_model,
    is_held_out,
    classify_urls,
    train_url_model,
    trees_as_sql,
    weak_labels,
)
from tonewatch.llm.web_text import extract_main_text, main_text
from tonewatch.sources.tables import get_table_path

ARTICLE_PARAGRAPHS = [generate_text(seed, 60) for seed in range(4)]
ARTICLE_HTML = "".join(f"<p>{paragraph}" for paragraph in ARTICLE_PARAGRAPHS)
ARTICLE_TEXT = " ".join(ARTICLE_PARAGRAPHS)
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))

PAGES = {
    "only ratios tell": (
        f"<div class=x><ul>{LINKS_HTML}</ul></div><div class=y><h1>Title</h1><div class=z>{ARTICLE_HTML}"
        "</div></div><div class=w><p>Made in 2024, by us.</div><div>Sign in</div>",
        f"Title {ARTICLE_TEXT}",
    ),
    "short article among long furniture": (
        f"<header>{ARTICLE_TEXT}</header><div class='top-ad'>{ARTICLE_TEXT}</div><article><h1>Hi</h1></article>"
        f"<div id=cookieNotice>{ARTICLE_TEXT}</div><aside>{ARTICLE_TEXT}</aside><footer>{ARTICLE_TEXT}</footer>",
        "Hi",
    ),
    "furniture inside the article": (
        f"<article><header><h1>Title</h1></header>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul>"
        "<form>Your name</form><p hidden>No"
        f"<section class=comments><article>{ARTICLE_HTML}</article></section></article>",
        f"Title {ARTICLE_TEXT}",
    ),
    "markup, references and white space": (
        "<head><title>No</title><style>p{}</style><script>'</p>no'</script></head><body class=ad>"
        "<p>un<b>bro</b>ken &amp;\n&lt;b&gt;&nbsp; &#233;<br>next<!-- no --><p><a href=x>link</a>",
        "unbroken & <b> é next link",
    ),
    "a form around the page": (
        f"<form><div class=has-sidebar><h1>A</h1>{ARTICLE_HTML}",
        f"A {ARTICLE_TEXT}",
    ),
    "names around the only article": (
        "<div class='page sidebar-left'><div class=sidebar>Links</div>"
        f"<article class=comments-open><h1>A</h1>{ARTICLE_HTML}<div class=comments>No</div>",
        f"A {ARTICLE_TEXT}",
    ),
    "a teaser beside the article": (
        f"<div class=related><article><h1>No</h1>{ARTICLE_HTML}</article></div><article>Yes",
        "Yes",
    ),
    "a wrapper that is named for its sidebar": (
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar><p>{ARTICLE_PARAGRAPHS[0]}"
        "</div></div><p>Copyright 2024, all rights reserved.",
        ARTICLE_TEXT,
    ),
    "a story right inside such a wrapper": (
        f"<div class=content-sidebar-wrap>{ARTICLE_HTML}</div><div>Copyright 2024.</div>",
        ARTICLE_TEXT,
    ),
    "the only article element is a teaser": (
        f"<div>{ARTICLE_HTML * 3}</div><article><h2>Next</h2><p>{generate_text(9, 60)}</article>",
        " ".join([ARTICLE_TEXT] * 3),
    ),
    "linked headline and list items": (
        f"<div><h1><a href=/>Title</a></h1>{ARTICLE_HTML}<ul>"
        + "<li><a href=/x>A very long name of a source</a> (pdf)" * 3,
        f"Title {ARTICLE_TEXT}" + " A very long name of a source (pdf)" * 3,
    ),
    "names that tell a subject": (
        f"<article>{ARTICLE_HTML}<section id=related-work><h2 id=social-media>Media</h2><p>It fell"
        " to <span class=share-price>$5</span> today. <span class=ad-label>Advert</span></section>",
        f"{ARTICLE_TEXT} Media It fell to $5 today.",
    ),
    "a discussion that is longer than the story": (
        f"<main><h1>Title</h1><p>{ARTICLE_PARAGRAPHS[0]}<div id=discussion>{ARTICLE_HTML * 9}</div></main>",
        f"Title {ARTICLE_PARAGRAPHS[0]}",
    ),
    "a headline above the article, and deep tables in it": (
        f"<main><h1>Title</h1><article>{ARTICLE_HTML}<div><div><table><tr><td>1<td>2</table></div>",
        f"Title {ARTICLE_TEXT} 1 2",
    ),
    "an unnamed column of prose beside the article": (
        f"<div><article><h1>A</h1>{ARTICLE_HTML}</article><div><h3>Us</h3><p>{ARTICLE_PARAGRAPHS[0]}</div></div>",
        f"A {ARTICLE_TEXT}",
    ),
    "tied paths": (
        "<div class=a><p>One, two.</div><nav>No</nav><div class=b><p>Six, ten.</div>",
        "One, two. Six, ten.",
    ),
    "nothing but furniture": (
        "<nav>Home</nav><article></article><div class=ad>Buy</div>",
        "",
    ),
    "cut inside a tag": ("<![odd]><p>Text &amp more<a href='x", "Text & more"),
    "plain text": ("1 < 2", "1 < 2"),
    "deep nesting": ("<div>" * 20_000 + "Deep", "Deep"),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(case):
    html, expected = PAGES[case]
    assert main_text(html) == expected


def extract_article_with_regex(html: str) -> str:
    article = re.search(r"(?s)<article>(.*)</article>", html)[1]
    return " ".join(
        unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", article))).split()
    )


def test_page_texts_query_returns_article_element_text(spark):
    data_dir = get_data_dir("sf0.01")
    pages = rows(
        spark.read.parquet(get_table_path(data_dir, "pages")), "page_id", "html"
    )
    expected = [(page_id, extract_article_with_regex(html)) for page_id, html in pages]
    assert rows(page_texts(spark, data_dir), "page_id", "text") == expected


def test_ratio_heuristics_extract_articles_without_semantic_tags():
    for html in pq.read_table(get_table_path(get_data_dir("sf0.1"), "pages"))[
        "html"
    ].to_pylist():
        non_semantic_html = re.sub(
            r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", html
        )
        assert (
            main_text(non_semantic_html)
            == main_text(html)
            == extract_article_with_regex(html)
        )
        assert main_text(html, threshold=0) != main_text(html)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <li> </div> <b <![ <!-- &# < x <nav> <td>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert "  " not in main_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    long_html = f"<article>{ARTICLE_HTML * 500}</article>"
    df = make_df(
        spark, "html string", {}, {"html": ""}, {"html": long_html}, {"html": long_html}
    )
    extracted_df = extract_main_text(with_conflicting_columns(df, "text"))
    assert rows(extracted_df, "text") == [
        ("",),
        ("",),
        *[(" ".join([ARTICLE_TEXT] * 500),)] * 2,
    ]
    assert rows(extract_main_text(df.limit(0))) == []


def make_urls_df(spark, *urls):
    return make_df(spark, "url string", *[{"url": url} for url in urls])


def make_labelled_urls_df(spark, seed: int):
    rng = random.Random(seed)
    benign = [
        f"https://{word}.example/{rng.choice(['', 'news/a'])}"
        for word in words(rng, 300)
    ]
    abusive = [
        f"http://{word}-{rng.randrange(10**5)}.{rng.choice(['test', 'example'])}/?a=1&b={word}"
        for word in words(rng, 60)
    ]
    entries = [{"url": url, "label": int(url in abusive)} for url in benign + abusive]
    return make_df(spark, "url string, label int", *entries, {"label": 1}, {"url": "x"})


def test_classifies_unseen_urls_without_python_udfs_or_shuffles(spark):
    model = train_url_model(make_labelled_urls_df(spark, 1), max_rows=200, trees=4)
    classified_df = classify_urls(make_labelled_urls_df(spark, 2).dropna(), model)
    assert (
        classified_df.filter("(verdict = 'block') = (label = 1)").count() > 0.99 * 360
    )
    assert not any(
        node in physical_plan(classified_df) for node in ("Python", "UDF", "Exchange")
    )


def test_classifies_held_out_sites_by_host_words_not_hyphens(spark, tmp_path):
    # Synthetic sites: the abusive keywords are not in any blocklist, and both classes use hyphens.
    rng, entries = random.Random(5), []
    for name in set(words(rng, 900)):
        label = int(rng.random() < 0.3)
        word = rng.choice(
            [["garden", "books", "kitchen"], ["jackpot", "payday", "keygen"]][label]
        )
        host = f"{name}{rng.choice('-.')}{word}.tld{rng.randrange(400)}"
        entries += [
            {"url": f"http://{prefix}{host}/", "label": label}
            for prefix in ("", "www.")
        ]
    labelled_df = make_df(spark, "url string, label int", *entries)
    pages_df = labelled_df.withColumn("page_id", xxhash64("url"))

    classified_df = url_verdicts(
        spark, write_tables(tmp_path, pages=pages_df, url_labels=labelled_df)
    )
    held_out = rows(
        classified_df.filter("held_out").join(pages_df, "page_id"),
        "host",
        "label",
        "verdict",
    )
    assert (
        len(held_out)
        == 2 * len({host.removeprefix("www.") for host, *_ in held_out})
        > 200
    )
    assert {row[1:] for row in held_out} == {(0, "allow"), (1, "block")}

    model = train_url_model(labelled_df.filter(~is_held_out()), trees=2)
    assert len(model.suffix_rates) > 256
    false_negative_df = make_df(
        spark, "url string, label int", {"url": "http://a.books.tld1/", "label": 1}
    )
    num_positives = sum(label for _, label, _ in held_out)
    assert rows(
        evaluate_url_model(
            labelled_df.filter(is_held_out()).union(false_negative_df), model
        )
    ) == [(len(held_out) + 1, 1.0, num_positives / (num_positives + 1))]


def test_url_verdicts_query_matches_rule_and_keyword_reference(spark):
    data_dir, expected = get_data_dir("sf0.01"), []
    pages_df = spark.read.parquet(get_table_path(data_dir, "pages"))
    for page_id, url in rows(pages_df, "page_id", "url"):
        host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path = host.lower(), slash + path
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback = (
            "block" if set(re.findall("[a-z]+", host)) & set(ABUSE_WORDS) else "allow"
        )
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(0, None, fallback))[1:])
        )
    assert rows(url_verdicts(spark, data_dir).drop("risk", "held_out")) == expected

    unseen_df = make_urls_df(
        spark, "http://casino.example.com/en/1", "http://my-garden.example.com/en/1"
    )
    classified_df = classify_urls(
        unseen_df, train_url_model(weak_labels(pages_df, URL_RULES), trees=2)
    )
    assert [verdict for _, verdict in rows(classified_df, "url", "verdict")] == [
        "block",
        "allow",
    ]


def test_trees_as_sql_matches_fitted_model(spark):
    df = spark.range(300).selectExpr(
        "id % 17 / 1e5 AS x", "-id % 7 AS y", "id * id % 3 AS label"
    )
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(df)
    risk = expr(f"1 / (1 + exp(-2 * ({trees_as_sql(model, ['x', 'y'])})))")
    abs_error = F.abs(vector_to_array("probability")[1] - risk)
    assert model.transform(df).agg(F.max(abs_error)).first()[0] < 1e-12


def test_applies_rules_to_edge_case_urls(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        (
            "ftp://A.Example.NET/en/x?to=http://b#c",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        (
            "http://a.org/fr/\n" + "x" * 50_000,
            "a.org",
            "/fr/\n" + "x" * 50_000,
            "org/fr/",
            "allow",
        ),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://É.internet/", "É.internet", "/", None, "allow"),
    ]
    df = with_conflicting_columns(
        make_urls_df(spark, *[url for url, *_ in expected] * 2), "host", "query", "risk"
    )
    model = train_url_model(weak_labels(make_urls_df(spark)))
    classified_df = classify_urls(df, model, URL_RULES)
    assert (
        rows(classified_df, "url", "host", "path", "rule", "verdict")[::2] == expected
    )
    assert set(rows(classified_df, "query", "row")) == {("mine", "mine")}
    assert rows(classify_urls(make_urls_df(spark), model, URL_RULES)) == []


def test_weak_labels_match_whole_words_in_host(spark):
    df = make_urls_df(
        spark, "http://a.net/", "http://alphabet.test/bet", "http://x-bet.net/"
    )
    assert [label for _, label in rows(weak_labels(df, URL_RULES))] == [None, 0, 1]
