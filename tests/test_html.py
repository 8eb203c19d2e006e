"""Text extraction, noise removal and time candidates of HTML pages."""

import re

import pytest
from pyspark.sql import functions as F

from newsrate.functions.html import raw_text, selected_raw_text, walk, without_noise
from newsrate.functions.text import normalize_whitespace


def py_normalize(text):
    text = re.sub(r"[ \t]{2,}", " ", text)
    text = re.sub(r"\n{3,}", "\n\n", text)
    return text.strip()


CASES = [
    ("<p>a<b>b</b>c</p>", "a\nb\nc"),
    ("<header><h1>H</h1></header><p>x</p>", "x"),
    ('<div class="ad">buy</div><p>x</p>', "buy\nx"),
    ('<p>a<script>var t="</p>"</script>b</p>', "a\nb"),
    ("<aside>a<aside>b</aside>c</aside>d", "d"),
    ('<a title="x>y">t</a>', "t"),
    ("<p>&amp;lt;</p>", "&lt;"),
    ("<p>a \t b\tc\n\n\n\nd</p>", "a b\tc\n\nd"),
    ("<nav>x</nav>&nbsp;", ""),
    ("<p>fish &amp chips</p>", "fish & chips"),
    ("<html><head><title>T</title></head><body><p>x</p><!-- c --><p>y</p></body></html>", "x\ny"),
    ("<P>Upper <B>case</B></P>", "Upper \ncase"),
    ("<p>one<p>two", "one\ntwo"),
    ("a</span>b", "ab"),
    ("<div><aside>x</div>y", "y"),
    ("<svg/><p>kept</p>", "kept"),
    ("<svg><title>x</title><p>y</p>z", "y\nz"),
    ("<svg><desc><p>x</p></desc><circle/></svg>y", "y"),
    ("<form>a<form>b</form>c</form>d", "cd"),
    ("<form>a</form>b<form>c</form>d", "b\nd"),
    ("<textarea><nav>x</nav> &lt;</textarea>y", "<nav>x</nav> <\ny"),
    ("<p>a<!-- c --!>b", "a\nb"),
    ("<p>a<!-->b<!-- -- > c", "a\nb"),
]


@pytest.mark.parametrize("page,expected", CASES)
def test_text(page, expected):
    assert py_normalize(raw_text(page)) == expected


@pytest.mark.parametrize("page,expected", CASES)
def test_strip_noise_keeps_text(page, expected):
    stripped = without_noise(page)
    assert py_normalize(raw_text(stripped)) == py_normalize(raw_text(page))
    for tag in ("script", "aside", "nav", "header"):
        assert f"<{tag}" not in stripped.lower()


def test_time_candidates():
    page = (
        '<meta name="date" content="2024-01-01"><meta property="article:published_time" content="bad">'
        '<meta name="pubdate" content="x"><meta name="pubdate" content="2024-02-02">'
        "<header><time>no attribute</time><time datetime='2024-03-05T10:00Z'>t</time></header>"
    )
    w = walk(page)
    assert w.meta == ["bad", "x", "2024-01-01", None, None]
    assert w.time_value == "2024-03-05T10:00Z"


def test_selector():
    page = '<body><p>z</p><div id="main"><p>a</p><div class="ads x">b</div></div></body>'
    assert py_normalize(selected_raw_text(page, "#main")) == "a"
    assert py_normalize(selected_raw_text(page, "div.missing")) == "z\na"
    assert py_normalize(selected_raw_text(page, None)) == "z\na"


def test_spark_whitespace_matches_python(spark):
    samples = ["  a  b\t\tc\n\n\n\nd  ", "\u001c x \u001f", "a\n \n \nb", "\tsingle\ttab"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(normalize_whitespace(F.col("t"))).collect()]
    assert got == [py_normalize(s) for s in samples]
