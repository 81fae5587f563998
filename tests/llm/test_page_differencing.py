"""Tests for article extraction from HTML pages. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.html_lines import extract_text_lines
from farehouse.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, table


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def make_unstructured_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish the template from the article."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<div class=x>The {section} desk</div><div class=y>{body}</div><div class=z>All {section} rights kept</div>"


@given(
    st.lists(st.integers(0, 5), max_size=40), st.lists(st.integers(0, 5), max_size=40)
)
def test_lcs_returns_common_subsequence_of_max_length(left, right):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1]),
        )

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == lcs_length(len(left), len(right))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p> a &amp;amp;\n <b>b</b>c&#233;<br>1 < 2<p title='>'>next",
            ["a &amp; bcé", "1 < 2", "next"],
        ),
        (
            "<p>Buy <span class='ad-slot'>now </span>milk<p hidden>no<p>yes",
            ["Buy milk", "yes"],
        ),
        (
            "<ul><li class=promo>no<li>yes</ul><DIV id=userComments><p>no</DIV>end",
            ["yes", "end"],
        ),
        ("<div class='has-sidebar'><svg/><p>yes<a href='", ["yes"]),
    ],
)
def test_extracts_visible_lines(page, expected):
    assert [
        line.text for line in extract_text_lines(page) if not line.is_furniture
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <li> <td> <tr> </p> <a <b> <!-- <script> ='  \" x &# ; / <nav>".split(
                " "
            )
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(line.text for line in extract_text_lines("".join(fragments)))


def test_removes_section_specific_boilerplate(spark, like_a_cluster):
    url_parts = [
        (host, section, n)
        for host in "ab"
        for section in ("news", "sport")
        for n in range(4)
    ]
    rows = [
        (
            page_id,
            f"https://{host}.example/{section}/{n}",
            make_unstructured_page(
                section, f"Story {page_id}", "It rained.", f"End {page_id}"
            ),
        )
        for page_id, (host, section, n) in enumerate(url_parts)
    ]
    rows += [
        (100 + n, f"HTTP://A.example/news/1?copy={n}", rows[1][2]) for n in range(20)
    ]
    result = extract_main_text(pages(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        page_id = 1 if row.page_id >= 100 else row.page_id
        assert (row.text, row.n_shared_lines) == (
            f"Story {page_id}\nIt rained.\nEnd {page_id}",
            3,
        )
        assert (
            url_parts[row.neighbour_id][:2] == url_parts[page_id][:2]
            and abs(row.neighbour_id - page_id) == 1
        )


def test_extracts_only_the_full_article_from_semantic_html(spark):
    def make_semantic_page(n):
        return f"""<header>Day {n}</header><nav>Menu {n}</nav><div>Ticker {n}</div><article><h1>Same title</h1>
            <p>Own {n}<p>Same line<div class=q>Read us daily</div><form>Mail {n}</form><div class=ad>Buy {n}</div>
            <section class=comments><article><p>Reply {n}</article></section></article><aside>More {n}</aside>"""

    result = extract_main_text(
        pages(
            spark,
            [(n, f"http://a.example/{n}", make_semantic_page(n)) for n in range(3)],
        )
    )
    assert collect_sorted_rows(result, "text") == [
        (f"Same title\nOwn {n}\nSame line",) for n in range(3)
    ]


def test_handles_edge_case_rows(spark):
    long_html = "".join(f"<p>line {n}" for n in range(30_000))
    rows = [(1, None, "<p>é😀")] * 2 + [
        (2, "http://a.example/", None),
        (3, "no url", ""),
        (None, "//b", "x"),
    ]
    rows += [
        (4, "http://c.example/1", f"<article>{long_html}"),
        (5, "http://c.example/2", f"{long_html}<p>own"),
    ]
    full_text = "\n".join(f"line {n}" for n in range(30_000))
    expected = [(1, "é😀", 2)] * 2 + [
        (2, "", 0),
        (3, "", 0),
        (4, full_text, len(full_text)),
        (5, "own", 3),
        (None, "x", 1),
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
