import re
from html import unescape

from pyspark.sql import types as T
from text_rows import store

from runledger.llm import queries
from runledger.llm.common import table
from runledger.llm.main_text import Potentials, extract_text, main_text, parse

PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("html", T.StringType()), T.StructField("text", T.StringType())])


def test_given_pages(spark, folder):
    """The given pages hold their text in one <article> of headings and paragraphs."""
    got = {r.page_id: r.text for r in queries.page_texts(spark, folder).collect()}
    pages = table(spark, folder, "pages").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*?)</article>", page.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " " if "br" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert got[page.page_id] == "\n\n".join(b for b in blocks if b)


def test_page_furniture_goes():
    """A made-up page without an <article>, with comments, a sidebar and a form."""
    page = """<html><head><title>T</title><style>x</style></head><body><header><p>Site name</p></header>
    <div class="sidebar"><p>Most read stories of this week</p></div><div class="cookie-notice"><p>We use cookies.</p></div>
    <div class="post content"><h2>Heading &amp; more</h2><p>First   paragraph of\n the story, long enough.<p>Second &eacute;
    <b>bold</b> paragraph<br>with a break.<ul><li>one<li>two</ul><div class="ad"><p>Buy now</p></div></div>
    <form><p>Your name</p></form><section id="comments"><p>Nice article, thank you for it!</p></section><footer>End</footer>"""
    assert main_text(page, Potentials({})).split("\n\n") == [
        "Heading & more", "First paragraph of the story, long enough.", "Second é bold paragraph with a break.", "one", "two"]


def test_formulas_stay():
    """A made-up page with a formula: what a reader sees of it stays, its source notation goes."""
    page = """<article><p>The area is <math><semantics><mrow><mi>A</mi><mo>=</mo><mn>12</mn></mrow>
    <annotation encoding="application/x-tex">A=12 \\quad</annotation></semantics></math> in total.</p></article>"""
    assert main_text(page, Potentials({})) == "The area is A=12 in total."


def test_marginals_match_enumeration():
    """Sum-product equals the sum over all labellings of a small tree."""
    from itertools import product

    import numpy as np

    tree = parse("<div><p>one</p><div class='ad'><p>two two</p></div></div><p>three</p>")
    model = Potentials({("edge 0", 1): 9.0, ("tag p", 1): 30.0, ("tag p", 0): 11.0, ("tag div", 0): 5.0})
    from runledger.llm.main_text import features

    own = [np.exp(np.clip(sum(model.odds.get(f, 0) for f in fs), -12, 12)) for fs in features(tree)]
    total = np.zeros(len(own) + 1)
    for y in product((0, 1), repeat=len(own)):
        p = [0.9, 0.1][y[0]] * np.prod([o if v else 1 for o, v in zip(own, y)])
        p *= np.prod([model.follow[y[tree.parent[i]], y[i]] for i in range(1, len(own))])
        total += p * np.array([*y, 1])
    assert np.allclose(model.marginals(tree), total[:-1] / total[-1])


def test_odd_pages(spark, tmp_path):
    html = [None, "", "plain text", "<p", "<<>>&#0;&nosuch;", "<div>" * 3000 + "deep", "</p></div><li>x", "<article></article>", "<script>1<2</script>"]
    pages = store(spark, tmp_path, [(i, h, "old") for i, h in enumerate(html)], PAGES, "pages")
    rows = extract_text(pages).collect()
    assert len(rows) == len(html)
    assert all(isinstance(r.text, str) and r.text != "old" for r in rows)
    assert {r.page_id: r.text for r in rows}[0] == ""
    assert extract_text(store(spark, tmp_path, [], PAGES, "none")).count() == 0


def test_text_of_drawings_is_kept():
    tree = parse("<p>Sales <svg><title>icon</title><defs><text>unused</text></defs><path d='M0'/><text>rose</text></svg> again</p>")
    text = " ".join("".join(part for _, parts in tree.runs for part in parts).split())
    assert text == "Sales rose again"
