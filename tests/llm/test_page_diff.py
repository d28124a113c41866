"""Main text extraction tests. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from piecework.llm import page_diff
from piecework.llm.html_lines import parse_page
from piecework.llm.page_diff import longest_common_subsequence, extract_main_text
from piecework.sources import scratch
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

SEQUENCE_STRATEGY = st.lists(st.integers(0, 5), max_size=25)


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return create_df(
        spark, "page_id long, url string, html string", rows_with_ids
    ).repartition(3)


def texts(spark, rows):
    return [
        row.text
        for row in collect_sorted(extract_main_text(pages(spark, rows)), "page_id")
    ]


def build_non_semantic_html(section, *lines):
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        "Welcome to our site",
        f"You are in {section}",
        *lines,
        "All content is ours",
    ]
    return f"<title>{lines[:1]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


@settings(deadline=None, database=None)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_alignment_is_a_longest_common_subsequence(left, right):
    aligned = longest_common_subsequence(np.array(left), np.array(right))
    assert aligned == sorted(set(aligned))
    assert brute_force.compute_lcs_length([left[n] for n in aligned], right) == len(
        aligned
    )
    assert len(aligned) == brute_force.compute_lcs_length(left, right)


@pytest.mark.parametrize("strip_lines", [1, 7, 8, 64])
def test_alignment_length_is_independent_of_strip_size(monkeypatch, strip_lines):
    monkeypatch.setattr(page_diff, "_STRIP_LINES", strip_lines)
    for left, right in np.random.default_rng(strip_lines).integers(0, 12, (10, 2, 100)):
        expected_length = brute_force.compute_lcs_length(left.tolist(), right.tolist())
        assert len(longest_common_subsequence(left, right)) == expected_length


def test_aligns_very_long_pages():
    left, right = np.arange(60_000), np.arange(60_000)
    right[[10, 59_000]] = 59_000, 10
    assert (
        longest_common_subsequence(left, right)
        == np.delete(left, [10, 59_000]).tolist()
    )


def test_decodes_character_references_of_any_length():
    assert parse_page(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#0;").lines == [
        "\ufffd A \ufffd"
    ]


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<p>a &amp;amp; b&#33;\n <b>c</b>d &lt;i&gt; 1 < 2",
            ["a &amp; b! cd <i> 1 < 2"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><P>yes',
            ["yes"],
        ),
        ('<p title="a>b"><b>one<br>two<p>three</b></i></div>', ["one", "two", "three"]),
        (
            "<header>h</header><nav>n</nav><p>yes<aside>a</aside><footer>f</footer>",
            ["yes"],
        ),
        (
            '<p class="cookie-notice">no<p>yes<div id="userComments"><p>no</div>',
            ["yes"],
        ),
        ("<p>yes<form><p>no<input><button>no</button></form><p hidden>no", ["yes"]),
        (
            '<p>a<span class="ad">no</span>b<div class="shadow header-3">c</div>',
            ["ab", "c"],
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><p>See <a>this</a> page",
            ["See this page"],
        ),
        ("<div>out</div><article><h1>T</h1><p><a>link</a></article>", ["T", "link"]),
        ("<article><header><h1>T</h1></header><p>yes<footer>no</footer>", ["T", "yes"]),
        (
            "<article><h1>T</h1><p>yes</p><article>a comment</article></article>",
            ["T", "yes"],
        ),
        (
            "<div>an ad</div><div><h1>T</h1><p>the long story</div>a remark",
            ["T", "the long story"],
        ),
        (
            "<div><h1>T</h1><p>lead</div><div><p>the long story",
            ["T", "lead", "the long story"],
        ),
        ('<div id="header">Site</div><p>yes', ["yes"]),
        ("<div>out</div><main><p>in</main>", ["in"]),
        ('<form><div class="has-sidebar"><h1>T</h1><p>yes</div></form>', ["T", "yes"]),
        ("<div><p>yes</div><div><h3>2 Comments</h3><p>no</div><p>too", ["yes", "too"]),
        ("<table><tr><td>a<td>b<tr><td><ul><li>c</ul>d</table>", ["a", "b", "c", "d"]),
        ("<nav>only a menu</nav><p>cut <a href='", ["cut"]),
    ],
)
def test_parses_html_like_a_browser_and_drops_marked_boilerplate(html, lines):
    assert parse_page(html).lines == lines


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<", '<a b="', "<!--", "<b></i>", "<li><i>", "<aside>", "<h2>Comments"],
)
def test_parses_very_long_malformed_html(piece):
    assert parse_page("<p>text</p>" + piece * 50_000).lines[0] == "text"


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removes_lines_shared_with_nearest_urls(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    rows, expected = [], []
    for host, section, count in [
        ("big", "news", 40),
        ("big", "sport", 40),
        ("small", "blog", 2),
    ]:
        for n in range(count):
            content_lines = [
                generate_text(f"{section}{n}", 6),
                generate_text(f"{n}{section}", 30),
            ]
            content_lines += ["A line that a few articles quote"] * (
                n % 5 == 0 and host == "big"
            )
            rows.append(
                (
                    f"http://{host}.test/{section}/{n:02d}",
                    build_non_semantic_html(section, *content_lines),
                )
            )
            expected.append("\n".join(content_lines))
    assert texts(spark, rows) == expected


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    article = generate_text("article", 200)
    rows = [
        (
            f"http://a.test/1?v={n}",
            build_non_semantic_html("news", article, f"Seen {n}"),
        )
        for n in (1, 2, 2)
    ]
    rows += [
        (f"http://a.test/{n}", build_non_semantic_html("news", generate_text(n, 20)))
        for n in (0, 2)
    ]
    assert texts(spark, rows)[:3] == [f"{article}\nSeen {n}" for n in (1, 2, 2)]


def test_removes_only_shared_boilerplate_inside_article_element(spark):
    html_template = (
        "<article><h1>{}</h1><p>A common saying</p><div>Tell a friend</div></article>"
    )
    rows = [(f"http://a.test/{n}", html_template.format(n)) for n in range(3)]
    assert texts(spark, rows) == [f"{n}\nA common saying" for n in range(3)]


def test_returns_one_row_per_edge_case_page(spark):
    paragraphs = [generate_text(n, 20) for n in range(5000)]
    rows = [
        (None, None),
        ("http://a.test/", ""),
        (None, "<p>x"),
        ("no host", "<p>x<p>y"),
    ]
    rows += [("http://b.test", "<p>".join(paragraphs))] * 2
    actual = collect_sorted(
        extract_main_text(with_conflicting_columns(pages(spark, rows))), "page_id"
    )
    assert [row.text for row in actual] == [
        "",
        "",
        "x",
        "x\ny",
        *["\n".join(paragraphs)] * 2,
    ]
    assert_columns_preserved(actual[0])


def test_empty_input(spark):
    assert texts(spark, []) == []
