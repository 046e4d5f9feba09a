import re
from html.parser import HTMLParser

import pytest
from hypothesis import given as for_all
from hypothesis import settings as examples
from hypothesis import strategies as st

from peakledger.llm.html_text import page_texts, render_page

TAGS = "table tr td caption tbody ul ol li p pre dd b br a span h1 h2".split() + [
    "i style=visibility:visible"
]
LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n  <b>bo</b>ld<p>two<br>lines": "Top\n\none bold\n\ntwo\nlines",
    "<div>a<div>b</div></div><div></div>c": "a\nb\nc",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>g": "- a\n- b\n  9. c\n  10. d\n      e\n- f\n\ng",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<table><tr><th>Name<th>Qty<tr><td>Pineapple<td align=right>7</table>": "Name       Qty\nPineapple    7",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d</table>": "a  b  c\n   d",
    "<table><tr><td>日本<td>x<tr><td>a<br>b<td>y</table>": "日本  x\na     y\nb",
    "<pre>a\n   b</pre>": "a\n   b",
    "a<script>var t='</p>x';</script><style>p{}</style><!-- <p>c --><template><p>d</template>b": "ab",
    "a<span hidden>x</span><p style='DISPLAY: none'>y<p>b": "a\n\nb",
    "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i></div>": "a",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>": "a\nb",
    "1 < 2 &amp; 3&nbsp;&gt; <a title='>'>2</a> &#x1F600;": "1 < 2 & 3 > 2 😀",
    "</div></li>a<td>b<a href='cut off": "ab",
    "<a hidden href=1>x<a href=2>shown</a>": "shown",
    "<table hidden>shown<tr><td>x</table>": "shown",
    "<span><div hidden>a</span>HIDDEN</div>shown": "shown",
    "<h1>Title</h2>body": "Title\n\nbody",
    "<b><p>one</b> two</p>": "one two",
    "<b hidden><div><p>x</b>one</p>two": "one\n\ntwo",
    "<p><b hidden>x<p>y</b>shown": "shown",
    "<table><td><b hidden>x<td>one</table>two": "one\n\ntwo",
    "<span style='display:block'>a</span><span style='display:block'>b</span>": "a\nb",
    "one <div style='display:inline'>line</div>": "one line",
    "two<i style='visibility:hidden'>x</i>words": "two words",
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
}


class ReferenceTextParser(HTMLParser):
    """Extract text outside script, style and title elements using the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.text, self.is_shown = "", True
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.is_shown = tag not in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.is_shown = True

    def handle_data(self, data):
        self.text += data * self.is_shown


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render_page(page) == (None, LAYOUT_CASES[page])


@examples(max_examples=500, deadline=None, database=None, derandomize=True)
@for_all(st.lists(st.tuples(st.sampled_from(TAGS), st.booleans())))
def test_renders_each_word_exactly_once_for_any_tag_order(tags):
    page = "".join(
        f"<{'/' * is_closing}{tag}> w{i} " for i, (tag, is_closing) in enumerate(tags)
    )
    assert sorted(re.findall(r"w\d+", render_page(page)[1])) == sorted(
        f"w{i}" for i in range(len(tags))
    )


def test_layout_handles_deep_nesting_and_wide_tables():
    assert render_page("<table><td>" * 50 + "a<td>b")[1] == "a  b"
    assert (
        render_page(f"<table><td>{'a' * 900}<td>b<tr><td>c<td>d")[1]
        == f"{'a' * 900}  b\n{'c':900}  d"
    )
    assert render_page("<ul><li>a" * 100)[1].splitlines()[-1] == " " * 198 + "- a"
    assert (
        render_page("<table><td colspan=900 rowspan=2>a<td>b<tr><td>c")[1]
        == "a  b\n   c"
    )


STYLES = [
    "",
    "",
    "",
    "display:none",
    "display:block",
    "display:inline",
    "visibility:hidden",
    "visibility:visible",
]
HTML_TREE_STRATEGY = st.recursive(
    st.sampled_from(["a", "b7", " c ", "19 d"]),
    lambda child_strategy: st.tuples(
        st.sampled_from(["div", "section", "blockquote", "span", "b", "template"]),
        st.sampled_from(STYLES),
        st.lists(child_strategy, max_size=4),
    ),
)


def markup(node):
    if isinstance(node, str):
        return node
    tag, style, children = node
    return f"<{tag} style='{style}'>{''.join(map(markup, children))}</{tag}>"


def render_reference_text(node, visible=True):
    if isinstance(node, str):
        return node if visible else " "
    tag, style, children = node
    if tag == "template" or style == "display:none":
        return ""
    visible = style == "visibility:visible" or (
        visible and style != "visibility:hidden"
    )
    text = "".join(render_reference_text(child, visible) for child in children)
    is_block = style == "display:block" or (
        tag not in ("span", "b") and style != "display:inline"
    )
    return f"\n{text}\n" if is_block else text


def words_by_line(text):
    return [line.split() for line in text.splitlines() if line.strip()]


@examples(max_examples=1000, deadline=None, database=None, derandomize=True)
@for_all(HTML_TREE_STRATEGY)
def test_words_and_lines_match_reference_renderer(tree):
    assert words_by_line(render_page(markup(tree))[1]) == words_by_line(
        render_reference_text(tree)
    )
