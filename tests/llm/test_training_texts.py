"""Fill-in-the-middle texts, importance resampling and article extraction."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lexmesh.llm import fill_in_middle, page_trees, resampling, wrappers

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts with unusual spaces, marks, empty parts and one very long text.
TEXTS = [
    None, "", " ", "a", "  a  ", "a b c \U0001f600 d\n\n", "x <P> y", "<S", "end <", "ß\x00b c", "one  two\tthree \x1f four ", "word " * 30_000,
    *(" ".join("abcdefgh"[: 1 + i % 8] for i in range(n)) for n in range(2, 60)),
]


def _draws(name: str) -> list[int]:
    digest = hashlib.sha256(name.encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def test_cuts_and_restored_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "x"), (None, "null id with words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r.row) for r in found) == Counter(rows)
    forms = Counter()
    for r in found:
        text = r.row.text or ""
        units = UNIT.findall(text)
        assert (r.restored, r.n) == (text, len(units))
        forms[r.form] += 1
        a, b, chosen, order = _draws(f"42:{'' if r.row.doc_id is None else r.row.doc_id}")
        if not text or "<P>" in text or chosen % 100 >= 50:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        first, last = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:last], units[last:]))
        psm = f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 80 else psm)
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
    assert min(forms[f] for f in ("plain", "spm", "psm")) > 2
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_counting(spark, longest):
    rng = random.Random(5)
    texts = [*TEXTS, *(" ".join(rng.choice(["Ab", "c-d", "é9", "Ünd", "z"]) for _ in range(rng.randrange(60))) for _ in range(2500))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[-1], 1), (5, texts[-1], 1), (5, texts[-1], 1)]
    target = ["Ab é9 Ab!", None, "c d Ab"]

    def buckets(text: str | None) -> list[int]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [crc32(g.encode()) % 500 for g in grams]

    own = [buckets(t) for _, t, _ in rows]
    s, t = Counter(b for x in own for b in x), Counter(b for x in target for b in buckets(x))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    scored, long = [], []
    for (doc_id, *_), found in zip(rows, own, strict=True):
        h = _draws(f"2024:{'' if doc_id is None else doc_id}")[0]
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((doc_id, len(found), weight, score))
        if len(found) >= 20:
            long.append(scored[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    result = resampling.resample(docs, goal, 30, longest, buckets=500)
    found = [tuple(r) for r in result.collect()]
    assert Counter(r[:4] for r in found) == Counter(scored)
    if longest == 1:  # features are words
        long.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
        drawn = sorted((r for r in found if r[4]), key=lambda r: r[4])
        assert [r[:4] for r in drawn] == long[: len(long) * 30 // 100]
        assert [r[4] for r in drawn] == list(range(1, len(drawn) + 1))
    assert resampling.resample(docs.limit(0), goal).count() == 0


def _page(number: int, body: str) -> str:
    return (
        f"<!DOCTYPE html><html><head><title>t{number}</title><style>p{{}}</style></head><body class='no-comments'>"
        f"<script>var t='</p>';</script><nav><ul>{'<li><a href=/x>home</a></li>' * (1 + number % 3)}</ul></nav>{body}"
        "<footer>&copy; all</footer></body></html>"
    )


def test_articles(spark):
    # Made-up pages: name of the case, html, expected text.
    cases = [
        ("plain", _page(1, "<article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree\n four<p>next &eacute;</article>"), "A & B\none two three four\nnext é"),
        ("parts beside", _page(2, "<aside>s</aside><article><p>in</p><div class='ad x'>buy</div><form>mail<input></form><p>on</p></article>"), "in\non"),
        ("comments", _page(3, "<div class=post-7><h2>T</h2><p>x</p></div><section id=comments><article class=comment>no</article></section>"), "T\nx"),
        ("cookies", _page(4, "<div role='alert'>We use cookies</div><main><ul><li>a<li>b</ul></main>"), "a\nb"),
        ("no article", _page(5, "<div><p>long enough text</p></div><div><a href=1>link one</a> <a href=2>link two</a></div>"), "long enough text"),
        ("cut off", "<article><h1>T</h1><p>x <b>y", "T\nx y"),
        ("form around all", "<body><form id=all><input type=hidden><article><p>x &lt;p&gt; 1 < 2</article></form>", "x <p> 1 < 2"),
        ("no markup", "just text", "just text"),
        ("empty", "", ""),
        ("null", None, ""),
        ("only markup", "<html><body><script>x</script></body></html>", ""),
        ("deep", "<div>" * 5000 + "x" + "</div>" * 5000, "x"),
        ("long", "<article>" + "<p>word</p>" * 30_000, "\n".join(["word"] * 30_000)),
        ("badly quoted", "<article><p title='it's' class=\"a>b\">x</p></article>", "x"),
    ]
    rows = [(i, f"http://h{i % 2}.org/{i}", html, "t") for i, (_, html, _) in enumerate(cases)] + [(99, None, cases[0][1], "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.row.page_id: r.text for r in wrappers.extract(pages.union(pages).repartition(50)).collect()}
    for i, (name, _, expected) in enumerate(cases):
        assert found[i] == expected, name
    assert found[99] == cases[0][2]
    assert wrappers.extract(pages.limit(0)).count() == 0


def test_template_texts_are_left_out(spark):
    html = [f"<article><h3>Read on!</h3><h1>title {i}</h1>{f'<p>text {i}</p>' * (i % 4)}</article>" for i in range(200)]
    same = ["<article><h1>copied</h1><p>again</p></article>"] * 200
    rows = [(f"http://a.org/{i}", h) for i, h in enumerate(html)] + [(f"http://b.org/{i}", h) for i, h in enumerate(same)]
    pages = spark.createDataFrame(rows, "url string, html string").repartition(40)
    found = {r.row.url: r.text for r in wrappers.extract(pages).collect()}
    assert found["http://a.org/1"] == "title 1\ntext 1"
    assert found["http://b.org/7"] == "copied\nagain"


def test_wrappers_resolve_differences():
    def learned(*pages: str) -> str:
        wrapper = wrappers.new_wrapper()
        for html in pages:
            wrappers.learn(wrapper, page_trees.read_page(html)[0])
        assert wrappers.expression(wrappers.load(wrappers.dump(wrapper))) == wrappers.expression(wrapper)
        return wrappers.expression(wrapper)

    assert learned("<h1>a</h1><p>b</p>") == "page[h1[#] p[#]]"
    assert learned("<h1>a</h1><p>b</p><p>c</p>", "<p>b</p>") == "page[h1[#]? (p[#])+]"
    assert learned("<h1>a</h1><p>b</p>", "<h1>a</h1><table><td>x</table><p>b</p>") == "page[h1[#] table[td[#]]? p[#]]"
    assert learned("<dl><dt>a<dd>b<dt>c<dd>d</dl>") == "page[dl[(dt[#] dd[#])+]]"
    assert learned("<ul><li>a</ul>", "<ul><li>a<li>b</ul>") == "page[ul[(li[#])+]]"
