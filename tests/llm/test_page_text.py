import html
import os
import random
import re

from rivulet.llm import page_text
from rivulet.llm.page_text import common_lines, extract_main_text, page_lines

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="header"><nav><ul><li>Home<li>News</ul></nav>
<div class="ad top">Buy</div><main><aside>side</aside><article><h1 class="header">A &amp; B</h1><p>One<br>two <b>three
<p class="notice">cookies<p>Four&nbsp;&copy;<form>Name <input></form><ul><li>five<li>six</ul><div id="comments"><p>first!</div></article><p>more</main><footer>F</footer>"""


def length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_longest_common_subsequence(monkeypatch):
    rng = random.Random(0)
    for limit in (1 << 28, 20):
        monkeypatch.setattr(page_text, "WHOLE_TABLE", limit)
        for _ in range(400):
            a, b = (rng.choices(range(5), k=rng.randrange(0, 25)) for _ in range(2))
            found = common_lines(a, b)
            rest = iter(a)
            assert found == sorted(set(found)) and all(b[j] in rest for j in found) and len(found) == length(a, b)


def test_markup_rules():
    lines = page_lines(ARTICLE)
    assert [t for t, place in lines if place == 2] == ["A & B", "One two three", "Four ©", "five", "six"]
    assert [t for t, place in lines if place == 1] == ["more"]


def test_pages_without_an_article_lose_lines_shared_with_their_neighbour(spark):
    page = lambda *own: "<body><p>Site name<div>Menu</div>" + "".join(f"<p>{x}</p>" for x in own) + "<p>All rights</body>"
    rows = [(i, f"http://h.org/a/{i:03d}?x={i}", page(f"text {i}", "Menu", f"end {i}")) for i in range(60)]
    rows += [(100, "https://H.org/z/1", page("copy")), (101, "https://h.org/z/2", page("copy")), (102, "http://one.org/", page("only")), (103, None, page("no url")),
             (104, "::", None), (105, "http://h.org/b", ""), (106, "http://h.org/c", "plain < text &am"), (107, "http://x.org", ARTICLE), (108, "http://x.org", ARTICLE), (109, "http://big.org", "<p>x" * 20000)]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string").repartition(4)
    out = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    # the inner "Menu" line equals a template line; all equal lines go with it
    assert [out[i] for i in range(60)] == [f"text {i}\nend {i}" for i in range(60)]
    assert out[101] == "Site name\nMenu\ncopy\nAll rights" and out[102] == "Site name\nMenu\nonly\nAll rights"
    assert out[103].split("\n")[2] == "no url" and out[104] == out[105] == "" and out[106] == "plain < text &am"
    assert out[107] == out[108] == "A & B\nOne two three\nFour ©\nfive\nsix" and out[109].count("\n") == 19999
    assert extract_main_text(pages.limit(0)).collect() == []


def test_main_elements_lose_lines_shared_with_their_neighbour(spark):
    rows = [(i, f"http://h.org/{i}", f"<body><p>Site<main><p>Sign in to read more<p>text {i}</main>") for i in range(6)]
    rows += [(10 + i, f"http://copy.org/{i}", "<body><main><p>a<p>b</main>") for i in range(2)]
    out = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {**{i: f"text {i}" for i in range(6)}, 10: "a\nb", 11: "a\nb"}


def test_articles_of_the_page_table(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    out = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    for row in pages.collect():
        inner = re.search(r"<article>(.*)</article>", row["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        want = "\n".join(b for b in blocks if b)
        assert out[row["page_id"]]["text"] == want and out[row["page_id"]]["n_chars"] == len(want)
