"""Tests that HTML parsing matches browser behaviour. Fragments are synthetic, and many are intentionally malformed."""

import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.pages.extract import with_parsed_html
from scoreloom.pages.markup import PageBatch
from tests.compare import collect_sorted_tuples
from tests.rows import make_result_html


def read(*sources, label="lblx"):
    """Parse each page and return its label text, table rows and element IDs."""
    batch = PageBatch(pa.array(sources, pa.string()))
    return pa.table(
        {"text": batch.label_texts(label), "rows": batch.rows(), "ids": batch.ids()}
    ).to_pylist()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<span id="a_lblX_b"> one <b> two </b> three </span>after', "onetwothree"),
        (
            "<SPAN ID=LBLX>&nbsp;R&amp;D &#39;x&#x27; &eacute; &bogus; </SPAN>",
            "R&D 'x' é &bogus;",
        ),
        ("<span id=lblx>&amp;lt;b&amp;gt; &lt;i&gt;</span>", "&lt;b&gt; <i>"),
        ("<span id='lblx1'></span><span id='lblx2'>second</span>", ""),
        ("<span id=lblx><span>inner</span>outer</span>after", "innerouter"),
        (
            '<a data-id="lblx" title=" id=lblx >">decoy</a><i id = "lblx" id="other">real</i>',
            "real",
        ),
        ("<i id=other id=lblx>only the first id counts</i>", ""),
        (
            "<!-- <i id=lblx>no</i> --><script>'<i id=lblx>no</i>'</script ><STYLE>i{}</STYLE><i id=lblx>yes</i>",
            "yes",
        ),
        ("<i id=lblx>a <!-- c --> b <script>x</script> c</i>", "abc"),
        ("<i title='<!--' id=lblx>a</i><!-->b", "a"),
        (
            "<textarea><i id=lblx>no</i></textarea><title id=lblx>a <b> c</title>",
            "a <b> c",
        ),
        ("<i id=lblx>1 < 2 <3</i>", "1 < 2 <3"),
        ("<i id=lblx>a </stray> b</i>", "a  b"),
        ("<i id=lblx>a <br> b\r\nc</i>", "ab\nc"),
        ("<input id=lblx>not inside", ""),
        ("<div><span id='lblx'/>still inside</div>after", "still inside"),
        ("<p id=lblx>one<p>two", "one"),
        ("<p id=lblx>one<div>two</div>", "one"),
        ("<ul><li id=lblx>one<ul><li>sub</ul><li>two</ul>", "onesub"),
        ("<table><tr><td><span id=lblx>one<td>two</table>", "one"),
        ("<span id=lblx><table><tr><td>one</span>two</table></span>after", "onetwo"),
        ("<body><span id=lblx>one</body>two", "onetwo"),
        ("<span id=lblx>cut off", "cut off"),
        ('<span id=lblx>cut off<b class="a > b', "cut off"),
        ("<span id=lblx>cut off<!-- in a comment", "cut off"),
        ("<span id=lblx>cut off<script>in a script", "cut off"),
        (
            '<script id="tpl_lblX">x</script><STYLE ID=lblx_css>i{}</STYLE><i id=lblx>real</i>',
            "real",
        ),
        ("<b><div id=lblx>AN</b>NA</div>after", "ANNA"),
        ("<form><div id=lblx>AN</form>NA</div>after", "ANNA"),
        ("<form id=lblx><div>AN</form>NA</div>after", "ANNA"),
        ("<form><p id=lblx>one</form>two", "one"),
        ("<b id=lblx>one<span><div>two</b>three</div>", "one"),
        (
            "<div id=lblx><i><b>one<p>two</b>three</i>four</p>five</div>six",
            "onetwothreefourfive",
        ),
        ("<b><span id=lblx>one</b>two", "one"),
        ("<iframe><i id=lblx>decoy</i></iframe><i id=lblx>real</i>", "real"),
        (
            "<template><template></template><i id=lblx>decoy</i></template><i id=lblx>real</i>",
            "real",
        ),
        ("<i id=lblx>one <template>hidden</i></template> two</i>", "onetwo"),
        ("<table><tr><td id=lblx>cell</td><i id=lblx>stray</i></tr></table>", "stray"),
        (
            "<div id=lblx><table><tr><td>cell</td>stray</tr></table>after</div>",
            "straycellafter",
        ),
        ("<table id=lblx>stray<tr><b>stray</b><td>cell</table>", "cell"),
    ],
)
def test_extracts_label_text(html, text):
    assert read(html)[0]["text"] == text


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        ("<table><tr><th>a</th><td></td></tr><tr></tr></table>", [["a", ""], []]),
        ("<TABLE><TR><TD>a<TH>b<TR><TD>c</TABLE>after", [["a", "b"], ["c"]]),
        ("<table><thead><tr><td>a<tbody><td>b</tr><td>c", [["a"], ["b"], ["c"]]),
        (
            "<table><tr><td>x<table><tr><td>a<td>b</table>y<td>z</table>",
            [["xaby", "a", "b", "z"], ["a", "b"]],
        ),
        ("<table><tr><td>a</td><table><tr><td>b</table>", [["a"], ["b"]]),
        ("<div><table><tr><td><b>a</div></td><td>b</table>", [["a", "b"]]),
        ("<tr><td>no table around</td></tr>", []),
        ("<table><template><tr><td>decoy</template><tr><td>real</table>", [["real"]]),
        ("<table><tr><td>a</td><td>b</t", [["a", "b"]]),
    ],
)
def test_extracts_table_rows(html, rows):
    assert read(html)[0]["rows"] == rows


def test_element_ids_are_lowercased():
    html = '<HTML ID=A><script id="s">"<i id=no>"</script><i id=""><b id=R&amp;D data-id=no>'
    assert read(html)[0]["ids"] == ["a", "s", "r&d"]


@pytest.mark.parametrize("unclosed", ["<font>", "<div>", "<b><span><div>"])
def test_parses_page_after_many_unclosed_tags(unclosed):
    (page,) = read(
        unclosed * 5_000 + make_result_html("ANNA", grades={"KS-301": "A"}),
        label="lblNameGrading",
    )
    assert (page["text"], page["rows"]) == ("ANNA", [["KS-301", "Some Title", "A"]])


HTML_FRAGMENTS = [
    *"<table> </table> <tr> </tr> <td> </td> <tbody> </tbody> <caption> <p> </p> <li> <a> </a> <form> </form>".split(),
    *"<html> <body> </body> <div> </div> <script> </script> <style> </style> <title> </title> <textarea>".split(),
    *"<!DOCTYPE <!-- --> < </ > = \" ' <span id=lblx &#x110000; &#0; &amp; text".split(),
    *"<b> </b> </i> <template> </template> <iframe> </iframe>".split(),
    *(" ", "<i id=lblx>", '<b title="', "<table><td>"),
]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_parses_arbitrary_malformed_html(html):
    (page,) = read(html)
    assert all(
        isinstance(text, str)
        for text in [page["text"], *page["ids"], *sum(page["rows"], [])]
    )


def generate_random_pages(count):
    rng = random.Random(5)
    return [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ]


def test_batch_parsing_matches_single_page_parsing():
    pages = generate_random_pages(1_000)
    assert read(*pages) == [read(page)[0] for page in pages]
    assert read() == []


def test_fast_path_matches_full_parser():
    pages = generate_random_pages(50_000)
    # A leading "<" is parsed as text outside any element and disables the fast path.
    assert read(*pages) == read(*[f"< {page}" for page in pages])


@pytest.mark.parametrize(
    "piece",
    [
        *(
            "<",
            "<a ",
            '<a b="',
            "<!--",
            "<!--<style></style>",
            "<script ",
            "<script>",
            "<title>",
        ),
        *("<b>", "<b></i>", "x</i>", "<div><li>", "<b><td>", "<a><div>", "<span></b>"),
    ],
)
def test_parse_time_is_bounded_on_pathological_input(piece):
    start_time = time.process_time()
    read(piece * 100_000)
    assert time.process_time() - start_time < 3


def test_fields_use_fallback_label_and_are_empty_for_missing_html(spark):
    fallback_html = "<i id=lblName>SECOND</i><i id=lblNameGrading> </i>"
    sources = [
        fallback_html,
        None,
        "<i id=lblNameGrading>FIRST</i><i id=lblSGPA>7</i>",
        "",
        fallback_html,
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(sources)), "number int, html string"
    ).coalesce(1)
    fields = collect_sorted_tuples(
        with_parsed_html(pages_df, fields=["name", "sgpa"]), "number", "name", "sgpa"
    )
    assert [row[1:] for row in fields] == [
        ("SECOND", ""),
        ("", ""),
        ("FIRST", "7"),
        ("", ""),
        ("SECOND", ""),
    ]
