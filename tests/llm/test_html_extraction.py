"""Tests for HTML parsing, tree alignment and wrapper induction. All pages are synthetic."""

import html
import random
import re
import time

import pytest

from cohortwatch.llm import html_tree, queries
from cohortwatch.llm.html_extraction import extract_main_text, induce_wrappers
from cohortwatch.llm.html_tree import align_trees, parse
from cohortwatch.llm.wrappers import load_wrapper
from tests.llm.corpus import prose, table, canonicalize_rows

SCHEMA = "page_id long, url string, html string"


def extract_single_page(page):
    return load_wrapper(None).extract(parse(page))


def make_article(seed):
    return [
        prose(seed, 4),
        *(prose(100 * seed + n, 25) for n in range(1, 2 + seed % 4)),
    ]


def unmarked_page(seed):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    title, *paragraphs = make_article(seed)
    notice = "<div><p>We are closed on Monday.</p></div>" if seed % 3 == 0 else ""
    return (
        f"<div><div>Home</div><div>About</div></div>{notice}"
        f"<div><div><h2>{title}</h2><p>Print this page<p>{'<p>'.join(paragraphs)}"
        f"<p>Tell a friend!</div><div><p>{prose(-seed, 6)}<p>Buy now</div></div>"
        f"<div><p>{prose(0, 300)}</p><p>All rights reserved</p></div>"
    )


def tabular_page(seed):
    return (
        f"<table><tr><td><p>Start<p>Archive<td><p>{'<p>'.join(make_article(seed))}<p>Back to the top"
        f"<tr><td><p>{prose(7000, 300)}<p>Imprint</table>"
    )


def boxed_page(seed):
    """Build a page in a distinct layout that shares its menu and containers with `unmarked_page`."""
    return (
        "<div><div>Home</div><div>About</div></div>"
        f"<div><p>{'<p>'.join(make_article(seed))}<p>Write to us</div><div><p>{prose(7001, 300)}</div>"
    )


def run_extraction(spark, rows, **options):
    return canonicalize_rows(
        extract_main_text(table(spark, rows, SCHEMA), **options).collect()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("  plain\n\ttext ", "plain text"),
        ("a &amp; b&#33; &eacute;&lt;p&gt; 1 < 2", "a & b! é<p> 1 < 2"),
        (
            "<P>un<B>broken</B><br>x<p>y<svg><g><text>logo</text></g></svg>z",
            "unbroken x yz",
        ),
        ("<p>a<select><option>b<option>c</select><p hidden>d<p>e", "a e"),
        ("<p>a <span class=ad>b<span>c</span>d</span>e", "a e"),
        ("<div class='with-sidebar'><p>kept</div>", "kept"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->kept",
            "kept",
        ),
        ("<p title='a>b' hidden-not=x>one<li>2<li>3</i></span></p>4", "one 2 3 4"),
        (
            "<b><p>bold</b> still</p><table><tr><td>a<td>b<tr><td>c</table>",
            "bold still a b c",
        ),
        ("<nav>menu</nav><footer>foot</footer>", ""),
        (
            "<form><h1>Title</h1><p>in a form</form><form><p>Sign in</form>",
            "Title in a form",
        ),
        (
            "<p>a <span class=ad>buy</span><button>go</button><i hidden>x</i>b<a href='",
            "a b",
        ),
        ("<div>" * 5000 + "deep" + "<p>" * 5000 + "end", "deep end"),
    ],
    ids=lambda value: (value or "")[:12],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_single_page(page) == text


def test_removes_marked_boilerplate_even_if_longer_than_article():
    noise = prose(1, 200)
    page = (
        f"<header><h1>Site</h1></header><div id=cookieNotice>{noise}</div><div class='has-sidebar'>"
        "<main><article><header><h1>Title</h1></header><section><p>One<ul><li>a<li>b</ul></section>"
        f"<div class='ad-slot'>{noise}</div><section><p>Two <a href=x>links</a></section></article>"
        f"<section class=comments><article><p>{noise}</article></section></main>"
        f"<aside>{noise}</aside></div>"
    )
    assert extract_single_page(page) == "Title One a b Two links"


@pytest.mark.parametrize("depth", [0, 97, 98, 99, 100, 500])
def test_removes_boilerplate_at_any_depth(depth):
    # This synthetic page is deliberately malformed.
    page = "<div>" * depth + (
        "<header><h1>Site</h1></header><form><p>Sign in</form>"
        "<div class=ad><header><h1>Shop</h1></header><h1></h1>Buy</div>"
        "<form><article><header><h1>Title</h1></header><p>Story</article></form>"
        "End<div class=comments><p>First!"
    )
    assert [node.text for node in parse(page).walk() if node.text] == [
        "Title",
        "Story",
        "End",
    ]


def test_removes_unmarked_comments_and_link_blocks_but_keeps_sections_and_tables():
    posts = "".join(
        f"<div><b>reader{n}</b><p>{prose(n, 90)}</p></div>" for n in range(3)
    )
    page = (
        "<div><p>Closed today</p></div><h1>Title</h1><p>Lead</p>"
        "<div><div><h2>A</h2><p>one</p></div><div><h2>B</h2><p>two</p></div></div>"
        "<table><tr><th>x<td>1<tr><th>y<td>2</table>"
        f"<div><h3>Replies</h3>{posts}</div><div><p><a href=/>Next</a></div><div><p>Imprint</div>"
    )
    assert extract_single_page(page) == "Title Lead A one B two x 1 y 2"


def test_alignment_preserves_order_and_ancestry():
    first = parse("<h1>x</h1><ul><li>1<li>2<li>3</ul><p>y</p>")
    second = parse("<p>y</p><ul><li>1<li>2</ul><div><h1>x</h1><p>y</p></div>")
    assert [node.tag for node, _ in align_trees(first, second)] == [
        "body",
        "ul",
        "li",
        "li",
    ]


def test_aligns_siblings_in_opposite_halves_of_long_lists():
    shared = "<div><p>x</div>" * 60
    assert (
        len(
            align_trees(
                parse("<h2>x</h2>" * 60 + shared), parse(shared + "<h3>x</h3>" * 60)
            )
        )
        == 121
    )


@pytest.mark.parametrize("seed", range(3))
def test_long_list_alignment_finds_as_many_pairs_as_full_dp_table(seed, monkeypatch):
    rng = random.Random(seed)
    blocks = ["<p>x", "<h2>x</h2>", "<div><p>x</div>", "<div><h2>x</h2><p>x<p>x</div>"]
    first, second = (parse("".join(rng.choices(blocks, k=size))) for size in (260, 190))
    pairs = align_trees(first, second)
    monkeypatch.setattr(html_tree, "_MAX_TABLE", 10**9)
    assert len(pairs) == len(align_trees(first, second))


@pytest.mark.parametrize("joined_by_shuffle", [False, True])
def test_induced_wrapper_extracts_article_without_semantic_markup(
    spark, request, joined_by_shuffle
):
    if joined_by_shuffle:
        request.getfixturevalue("nothing_is_small")
    urls = ["https://a.example/", "http://user@A.example:8080/x?y", "https://b.example"]
    rows = [(n, urls[n % 3], unmarked_page(n)) for n in range(1, 40)]
    assert "rights reserved" in extract_single_page(rows[0][2])
    assert run_extraction(spark, rows) == canonicalize_rows(
        (n, url, " ".join(make_article(n))) for n, url, _ in rows
    )


def test_removes_template_text_from_rare_layouts_of_a_host(spark):
    layouts = [unmarked_page] * 178 + [tabular_page] * 2 + [boxed_page] * 10
    layouts += [lambda seed: f"<center>{tabular_page(seed)}"] * 10
    rows = [(n, "//a.example", make_page(n)) for n, make_page in enumerate(layouts, 1)]
    expected = canonicalize_rows(
        (n, url, " ".join(make_article(n))) for n, url, _ in rows
    )
    actual = run_extraction(spark, rows)
    assert actual == expected, f"{len(set(actual) - set(expected))} wrong texts"


def test_pages_with_rare_structures_are_clustered_with_their_layout(spark):
    def make_nested_page(make_page, seed, depth):
        inset = f"{'<div>' * depth}inset {seed}{'</div>' * depth}<p>end {seed}"
        return make_page(seed).replace(
            make_article(seed)[-1], make_article(seed)[-1] + inset
        )

    pages = [(n, unmarked_page(n), "") for n in range(1, 60)]
    pages += [(60, make_nested_page(unmarked_page, 60, 1), " inset 60 end 60")] * 2
    pages += [
        (n, make_nested_page(tabular_page, n, n - 60), f" inset {n} end {n}")
        for n in (61, 62, 63)
    ]
    actual = run_extraction(spark, [(n, "//a.example", page) for n, page, _ in pages])
    assert actual == canonicalize_rows(
        (n, "//a.example", " ".join(make_article(n)) + suffix) for n, _, suffix in pages
    )


def test_precomputed_wrapper_handles_new_pages_and_unseen_layouts(spark):
    training_rows = [(n, "//a.example", unmarked_page(n)) for n in range(1, 6)]
    wrappers = induce_wrappers(table(spark, training_rows, SCHEMA))
    unseen_layout = "<table><tr><td><a href=/>Home</a><td><p>Quite<p>different</table>"
    rows = [(9, "//a.example", unmarked_page(9)), (10, "//a.example", unseen_layout)]
    expected = [
        (9, "//a.example", " ".join(make_article(9))),
        (10, "//a.example", "Quite different"),
    ]
    assert run_extraction(spark, rows, wrappers=wrappers) == canonicalize_rows(expected)


def test_preserves_text_with_duplicates_large_pages_and_nulls(spark):
    paragraphs = [prose(n, 8) for n in range(3000)]
    large_page = f"<article><p>{'<p>'.join(paragraphs)}"
    text = " ".join(paragraphs)
    rows = [
        (1, "//copies.example", large_page, text),
        (2, "//copies.example", f"{large_page}<p>more", f"{text} more"),
        (3, "//twice.example", "<div><p>same<p>page</div>", "same page"),
        (3, "//twice.example", "<div><p>same<p>page</div>", "same page"),
        (4, "//twice.example", None, ""),
        (5, "", "", ""),
        (None, None, "<p>lost", "lost"),
    ]
    assert run_extraction(spark, rows) == canonicalize_rows(
        (n, url, expected) for n, url, _, expected in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_sample_page_texts_match_article_elements(spark, sample):
    def extract_article_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = queries.read(spark, sample, "pages").collect()
    expected = [
        (
            p.page_id,
            p.url,
            extract_article_text(p.html),
            len(extract_article_text(p.html)),
        )
        for p in pages
    ]
    assert canonicalize_rows(
        queries.page_texts(spark, sample).collect()
    ) == canonicalize_rows(expected)


def test_decodes_character_references_with_thousands_of_digits():
    # These synthetic character references are deliberately malformed.
    page = parse(f"<p>&#{'0' * 9000}65; &#{'9' * 9000}; &#{'0' * 9000}; &#128512;</p>")
    assert [leaf.text for leaf in page.children] == ["A � � \U0001f600"]


def test_deeply_nested_tags_do_not_take_quadratic_time():
    # These synthetic pages are deliberately malformed. Scanning the open tags would take minutes.
    unclosed = "<code>" * 60_000 + "<p>x</p>" * 60_000
    interleaved = "<code><div>" * 60_000 + "</code>" * 60_000 + "y"
    start_time = time.process_time()
    assert [leaf.text for leaf in parse(unclosed).children] == ["x"] * 60_000
    assert [node.text for node in parse(interleaved).walk() if node.text] == ["y"]
    assert time.process_time() - start_time < 60
