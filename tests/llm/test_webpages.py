import os
import random
import re

import pytest
from pyspark.sql import functions as F

from afterhours.llm.webpages import article_texts, extract_main_text, main_text

# Pages made up for these tests.
STORY = "The council voted on Tuesday to keep the square open until two in the morning on weekends."


def test_marked_parts_of_a_page_are_left_out():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head>
    <body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="cookie-notice"><p>{STORY}</p></div>
    <main><article class="post"><header class="post-header"><h1>Open &amp; late</h1></header>
    <p>{STORY}<p>Short.<br>Next&nbsp;&#8211; line <div id="ad_1"><p>Buy now, it is cheap and good.</p></div>
    <form><label>Mail</label><input><button>Send</button></form>
    <section id="comments"><article class="comment"><p>{STORY} I disagree with it.</p></article></section></article></main>
    <aside><p>{STORY}</p></aside><footer><p>{STORY}</p></footer></body></html>"""
    assert main_text(page) == f"Open & late\n{STORY}\nShort. Next – line"


def test_pages_without_an_article_element_are_split_by_density():
    links = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(12))
    story = "".join(f"<p>{STORY} Part {i}.</p>" for i in range(6))
    page = f"<body><div><ul>{links}</ul></div><div><div><h2>Head</h2>{story}<p>End.</p></div></div><div><ul>{links}</ul></div></body>"
    assert main_text(page) == "\n".join(["Head", *(f"{STORY} Part {i}." for i in range(6)), "End."])


def test_broken_markup_never_fails_and_costs_linear_time():
    rng = random.Random(3)
    parts = ["<", ">", "</", "<!", "<![", "<![x[", "<!--", "-->", "<?", "<p>", "</p>", "<a href=", '"', "&", "&#x110000;", " x ",
             "<script>", "</script>", "\0", "<article>", "</article>", "<li>", "]>", "/"]
    for _ in range(3000):
        assert isinstance(main_text("".join(rng.choice(parts) for _ in range(rng.randrange(25)))), str)
    for unit in ("<!--", "<a ", "<p><b>x", "<div>"):
        main_text(unit * 30000)


def test_odd_rows_and_clashing_columns(spark):
    long = "<article>" + f"<p>{STORY}</p>" * 20000 + "</article>"
    pages = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "just text", "c"), (3, "just text", "c"), (4, long, "d"), (None, "<p>", "e")],
                                  "page_id long, html string, text string")
    rows = extract_main_text(pages).select("page_id", F.length("text").alias("n"), F.substring("text", 1, 9).alias("text")).collect()
    assert sorted((r.page_id or 0, r.n, r.text) for r in rows) == [
        (0, 0, ""), (1, 0, ""), (2, 0, ""), (3, 9, "just text"), (3, 9, "just text"), (4, 20000 * (len(STORY) + 1) - 1, STORY[:9])]
    assert extract_main_text(pages.limit(0)).count() == 0
    renamed = extract_main_text(pages.select("page_id", F.col("html").alias("text")), "text")
    assert renamed.columns == ["page_id", "text"] and renamed.where("text = 'just text'").count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_block_of_the_article_is_kept(spark, data_root, scale):
    """The pages in use have one ``<article>`` of headings and paragraphs; cut it out by pattern."""
    import html

    def expected(page):
        blocks = re.split(r"</?(?:p|h1)>", page[page.index("<article>") + 9:page.index("</article>")])
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split()) for block in blocks]
        return "\n".join(text for text in texts if text)

    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(data_root, scale, "pages.parquet")).collect()}
    rows = article_texts(spark, os.path.join(data_root, scale)).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in rows} == {i: (expected(p), len(expected(p))) for i, p in pages.items()}
