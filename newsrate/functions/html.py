"""Text, publication-time candidates and cleaned markup of HTML pages.

Markup nests, so it cannot be taken apart with regular expressions alone: removing an
element "with its contents" needs a stack of open elements. This module walks each page
once with the standard library's HTML tokenizer and keeps that stack, following the
HTML5 tree-building rules that decide which text ends up where:

* text is collected only inside ``<body>`` (opened explicitly or implied by content);
* every element boundary or comment ends a text node, but a stray end tag that closes
  nothing is ignored and does not split the text around it;
* a start tag of a block element closes an open ``<p>``, as an HTML5 parser does;
* ``script`` and ``style`` content is raw text, so a ``"</p>"`` inside it ends nothing, and that of
  ``textarea`` is text without elements;
* the start tag of an ordinary element ends an open drawing or formula, and a form cannot hold another;
* character references are decoded, including legacy forms such as ``&amp`` with no
  semicolon, and line endings are normalised first.

The walk runs inside plain Python UDFs, one page per call and one pass per page. Spark
hands them about 100 pages at once, where an Arrow batch may hold thousands, so a worker
needs little memory however many pages a task has. Everything else (white space rules,
time parsing, joins) stays in Spark.
"""

from __future__ import annotations

import html as _html
import re
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrate.session import ship_package

# Elements removed together with their contents before text is taken.
NOISE_TAGS = frozenset(
    {"script", "style", "nav", "footer", "header", "aside", "form", "button", "iframe", "noscript", "svg", "figure"}
)
# Class names that mark an advertisement, removed by selector-based extraction.
AD_CLASSES = frozenset({"ad", "ads"})
# Meta tags that may carry the publication time, in priority order: (attribute, value).
META_TIME_SELECTORS = (
    ("property", "article:published_time"),
    ("name", "pubdate"),
    ("name", "date"),
    ("property", "og:article:published_time"),
    ("itemprop", "datePublished"),
)

_VOID = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr",
     "param", "keygen", "basefont", "bgsound", "frame"}
)
# Start tags that may appear before the body without opening it.
_HEAD_TAGS = frozenset(
    {"html", "head", "title", "meta", "link", "style", "script", "base", "noscript", "template", "basefont", "bgsound"}
)
_HEAD_TEXT_HOLDERS = frozenset({"title", "script", "style", "noscript", "template"})
# Start tags that close an open <p> (HTML5 "in body" rules).
_CLOSES_P = frozenset(
    {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
     "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main",
     "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul", "li", "dd", "dt", "listing", "xmp",
     "plaintext", "search"}
)
_P_SCOPE_STOP = frozenset({"button", "table", "td", "th", "caption", "html", "applet", "marquee", "object", "template"})
# Elements that an end tag of an inline element never closes.
_BLOCKS = _CLOSES_P | _P_SCOPE_STOP | {"body", "tr", "tbody", "thead", "tfoot", "iframe", "select", "script", "style", "noscript"}
# Start tags that end an open <svg> or <math>, unless inside an element that may hold ordinary content.
_ENDS_FOREIGN = frozenset(
    {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3",
     "h4", "h5", "h6", "head", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s",
     "small", "span", "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var"}
)
_FOREIGN = frozenset({"svg", "math"})
_HOLDS_ORDINARY = frozenset({"foreignobject", "desc", "title", "mi", "mo", "mn", "ms", "mtext"})
_COMMENT_END = re.compile(r"--!?>")
_SINGLETON = frozenset({"html", "head", "body"})
_TABLE_PARTS = frozenset({"table", "caption", "tbody", "thead", "tfoot", "tr", "td", "th"})
_PLACEHOLDER = "<wbr>"


def parse_selector(selector: str | None):
    """Split a CSS selector of the forms ``tag``, ``.class``, ``#id`` or ``tag.class``."""
    if selector is None or not selector.strip():
        return None
    sel = selector.strip()
    if sel.startswith("#"):
        return (None, None, sel[1:])
    if "." in sel:
        tag, cls = sel.split(".", 1)
        return (tag.lower() or None, cls, None)
    return (sel.lower(), None, None)


class PageWalker(HTMLParser):
    """One pass over a page: body text nodes, time candidates and the markup without noise."""

    def __init__(self, drop_ads: bool = False, selector=None, keep_markup: bool = False):
        super().__init__(convert_charrefs=True)
        self.drop_ads = drop_ads
        self.selector = selector
        self.keep_markup = keep_markup
        self.stack: list[list] = []  # [tag, is_noise, is_ad, is_selected, was_written]
        self.hidden = 0  # open noise (and ad) elements
        self.selected_depth = 0  # open elements matching the selector (0 or 1 outermost)
        self.selected_seen = False
        self.in_body = False
        self.in_form = False
        self.pending: list[str] = []
        self.texts: list[str] = []
        self.selected_texts: list[str] = []
        self.meta: list = [None] * len(META_TIME_SELECTORS)
        self.meta_found = [False] * len(META_TIME_SELECTORS)
        self.time_value = None
        self.time_found = False
        self.out: list[str] = []

    # -- text nodes -------------------------------------------------------------------
    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if self.hidden:
            return
        if not self.in_body:
            if not text.strip() or (self.stack and self.stack[-1][0] in _HEAD_TEXT_HOLDERS):
                return
            self.in_body = True
        if not text.strip():
            text = "\n" if "\n" in text else " "
        self.texts.append(text)
        if self.selected_depth:
            self.selected_texts.append(text)

    def handle_data(self, data):
        if self.hidden:
            return
        if self.cdata_elem == "textarea":
            data = _html.unescape(data.removeprefix("\n"))
        self.pending.append(data)
        if self.keep_markup:
            top = self.stack[-1][0] if self.stack else None
            self.out.append(data if top in ("script", "style") else _html.escape(data, quote=False))

    # -- elements ---------------------------------------------------------------------
    def _matches(self, tag, attrs) -> bool:
        if self.selector is None or self.selected_seen:
            return False
        want_tag, want_class, want_id = self.selector
        if want_tag is not None and tag != want_tag:
            return False
        if want_class is not None and want_class not in (attrs.get("class") or "").split():
            return False
        if want_id is not None and attrs.get("id") != want_id:
            return False
        return True

    def _pop_to(self, index: int):
        while len(self.stack) > index:
            tag, noise, ad, selected, _ = self.stack.pop()
            if noise or ad:
                self.hidden -= 1
            if selected:
                self.selected_depth -= 1

    def _open_element(self, tag) -> int | None:
        """Where on the stack the element is that an end tag closes, if one is in its scope."""
        stops = _P_SCOPE_STOP if tag == "p" else _P_SCOPE_STOP - {"button"} if tag in _BLOCKS else _BLOCKS
        if tag in _TABLE_PARTS:
            stops = frozenset({"table", "html", "template"})
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                return i
            if self.stack[i][0] in stops:
                return None
        return None

    def _close_p(self):
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag == "p":
                self._pop_to(i)
                return
            if tag in _P_SCOPE_STOP:
                return

    def _close_foreign(self):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in _HOLDS_ORDINARY:
                return
            if self.stack[i][0] in _FOREIGN:
                self._pop_to(i)
                return

    def _note_times(self, tag, attrs):
        if tag == "meta":
            for i, (key, value) in enumerate(META_TIME_SELECTORS):
                if not self.meta_found[i] and attrs.get(key) == value:
                    self.meta_found[i] = True
                    self.meta[i] = attrs.get("content")
        elif tag == "time" and not self.time_found and "datetime" in attrs:
            self.time_found = True
            self.time_value = attrs["datetime"] or ""

    def handle_starttag(self, tag, attrs_list, self_closing=False):
        attrs = {}
        for key, value in attrs_list:
            attrs.setdefault(key, "" if value is None else value)
        self._note_times(tag, attrs)
        if tag in _SINGLETON and any(entry[0] == tag for entry in self.stack):
            if tag == "body":
                self.in_body = True
            return
        if tag == "form":
            if self.in_form:
                return
            self.in_form = True
        self._flush()
        if tag in _ENDS_FOREIGN:
            self._close_foreign()
        if tag == "body" or (not self.in_body and tag not in _HEAD_TAGS):
            self.in_body = True
        if tag in _CLOSES_P:
            self._close_p()
        if tag == "button" and (open_button := self._open_element("button")) is not None:
            self._pop_to(open_button)
        noise = tag in NOISE_TAGS
        ad = self.drop_ads and bool(AD_CLASSES.intersection((attrs.get("class") or "").split()))
        written = self.keep_markup and not self.hidden and not noise
        if self.keep_markup and not self.hidden:
            if noise:
                if self.in_body:
                    self.out.append(_PLACEHOLDER)
            else:
                self.out.append(self.get_starttag_text() or f"<{tag}>")
        foreign = tag in _FOREIGN or any(e[0] in _FOREIGN for e in self.stack)
        if tag in _VOID or (self_closing and foreign):
            return
        selected = not self.hidden and not noise and not ad and self._matches(tag, attrs)
        if selected:
            self.selected_seen = True
            self.selected_depth += 1
        if noise or ad:
            self.hidden += 1
        self.stack.append([tag, noise, ad, selected, written])
        if tag == "textarea":
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, self_closing=True)

    def handle_endtag(self, tag):
        if tag == "form":
            self.in_form = False
        i = self._open_element(tag)
        if i is None:
            if tag in ("p", "br"):
                self._flush()
                if self.keep_markup and not self.hidden:
                    self.out.append(f"</{tag}>")
            return
        if tag in ("html", "body"):
            return
        self._flush()
        written = self.stack[i][4]
        self._pop_to(i)
        if written:
            self.out.append(f"</{tag}>")

    def parse_comment(self, i, report=1):
        """A comment ends at ``-->`` or ``--!>``, at once after ``<!--`` if ``>`` or ``->`` follows, or with the page."""
        page = self.rawdata
        if short := next((s for s in (">", "->") if page.startswith(s, i + 4)), None):
            end = i + 4 + len(short)
        else:
            found = _COMMENT_END.search(page, i + 4)
            end = found.end() if found else len(page)
        self.handle_comment(page[i + 4 : end])
        return end

    def handle_comment(self, data):
        self._flush()
        if self.keep_markup and not self.hidden and self.in_body:
            self.out.append(_PLACEHOLDER)

    def unknown_decl(self, data):
        self.handle_comment(data)

    def handle_decl(self, decl):
        if self.keep_markup and not self.hidden:
            self.out.append(f"<!{decl}>")

    def handle_pi(self, data):
        self.handle_comment(data)

    def run(self, page: str):
        self.feed(page.replace("\r\n", "\n").replace("\r", "\n"))
        self.close()
        self._flush()
        return self


def walk(page: str | None, **options) -> PageWalker | None:
    if page is None:
        return None
    return PageWalker(**options).run(page)


def raw_text(page: str | None) -> str | None:
    """Body text nodes outside noise, joined by newlines, before white space rules."""
    walker = walk(page)
    return None if walker is None else "\n".join(walker.texts)


def without_noise(page: str | None) -> str | None:
    """The page markup with noise elements and comments removed."""
    walker = walk(page, keep_markup=True)
    return None if walker is None else "".join(walker.out)


def selected_raw_text(page: str | None, selector: str | None) -> str | None:
    """Text under the first element matching ``selector`` (else the body), ads removed."""
    walker = walk(page, drop_ads=True, selector=parse_selector(selector))
    if walker is None:
        return None
    texts = walker.selected_texts if walker.selected_seen else walker.texts
    return "\n".join(texts)


PAGE_FACTS = T.StructType(
    [T.StructField("raw_text", T.StringType())]
    + [T.StructField(f"meta{i}", T.StringType()) for i in range(len(META_TIME_SELECTORS))]
    + [T.StructField("time_value", T.StringType())]
)


def _facts_of(page: str | None) -> tuple:
    walker = walk(page)
    if walker is None:
        return (None,) * len(PAGE_FACTS)
    return ("\n".join(walker.texts), *walker.meta, walker.time_value)


# Marked non-deterministic so that a filter on a page's facts does not walk every fetch of the log before its final ones are chosen.
_page_facts = F.udf(_facts_of, PAGE_FACTS, useArrow=False).asNondeterministic()
_without_noise = F.udf(without_noise, T.StringType(), useArrow=False)
_selected_text = F.udf(selected_raw_text, T.StringType(), useArrow=False)


def page_facts(html: Column) -> Column:
    """Struct of ``raw_text``, the five meta time candidates and the first ``<time datetime>``."""
    ship_package()
    return _page_facts(html)


def strip_noise_html(html: Column) -> Column:
    """Markup left after removing noise elements and comments."""
    ship_package()
    return _without_noise(html)


def selector_raw_text(html: Column, selector: Column) -> Column:
    """Raw text under a CSS selector after removing noise and ads."""
    ship_package()
    return _selected_text(html, selector)
