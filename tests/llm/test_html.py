"""Tests for HTML wrapper inference and text extraction. All sites and pages are synthetic."""

import random
from itertools import islice, product

import pytest

from filmlake.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from filmlake.llm.html_tree import parse
from filmlake.llm.wrappers import dumps, generalize, loads, build_wrapper
from tests.llm.corpora import documents, prose, has_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LEGAL_NOTICE = prose(random.Random(9), 120)


def wrapper_of(*pages):
    wrapper, *others = (loads(dumps(build_wrapper(parse(page)))) for page in pages)
    for other in others:
        generalize(wrapper, other)
    return wrapper


def make_class_names(count):
    return ["".join(letters) for letters in islice(product("qxzjvw", repeat=4), count)]


def make_irregular_blocks(rng, count):
    """Return the HTML and text of randomly ordered sibling blocks that rarely collapse into repeating patterns."""
    blocks = [
        (rng.choice(["p", "h2", "h3", "pre", "blockquote", "figure"]), prose(rng, 6))
        for _ in range(count)
    ]
    return "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks), " ".join(
        text for _, text in blocks
    )


def make_page_without_hints(rng, n_paragraphs):
    """Return the HTML and article text of a page with non-semantic markup, a long fixed notice, a varying ad and comments."""
    title = prose(rng, 4)
    body = [prose(rng, rng.randint(3, 60)) for _ in range(n_paragraphs)]
    menu = "".join(
        f"<li><a href='/x'>{prose(rng, 9)}</a>" for _ in range(rng.randint(2, 9))
    )
    comments = "".join(
        f"<div><h4>{prose(rng, 1)}</h4><p>{prose(rng, 20)}</div>"
        for _ in range(rng.randrange(7))
    )
    page = (
        f"<div class=a><ul>{menu}</ul></div><div class=b>{prose(rng, 12)}</div><h1>{title}</h1>"
        f"<div class=c{rng.randrange(99)}>{''.join(f'<p>{text}' for text in body)}<h5>Tell a friend</h5></div>"
        f"<div class=d>{comments}</div><div class=e><p>{LEGAL_NOTICE}</p></div>"
    )
    return page, " ".join([title, *body])


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Shop</h1><ul><li>a</ul><dl><dt>k<dd>1</dl>",
        "<h1>Shop</h1><p>Sale</p><ul><li>b<li>c</ul><dl><dt>l<dd>2<dt>m<dd>3<dd>4</dl>",
        "<h1>Shop</h1><ul></ul><dl><dt>n<dd>5</dl>",
    ]
    expected = (
        "<body><h1>#fixed</h1>(<p>#fixed</p>)?<ul>(<li>#text</li>)*</ul>"
        "<dl>(<dt>#text</dt>(<dd>#text</dd>)+)+</dl></body>"
    )
    assert str(wrapper_of(*pages)) == str(wrapper_of(*pages[::-1])) == expected


def test_wrapper_deduplicates_terms_without_losing_text():
    rng = random.Random(0)
    names = ["".join(rng.choices("qxzjvw", k=9)) for _ in range(700)]
    pages = [
        f"<article><p>{name}</p><section class={name}>own {name}</section></article>"
        for name in names
    ]
    wrapper = wrapper_of(*pages)
    assert dumps(wrapper).count('["') == 4 + 2 * len(names)
    assert [extract_page_text(page, wrapper) for page in pages] == [
        f"{name} own {name}" for name in names
    ]


def test_removes_boilerplate_from_long_and_short_articles():
    rng = random.Random(4)
    halves = [
        (make_irregular_blocks(rng, count), make_irregular_blocks(rng, count))
        for count in [2, 400, 3, 1500, 1, 300] * 5
    ]
    footer = "<ul><li><a href=/>More stories</a></ul><p>Tell a friend</p>"
    pages = [
        f"<article>{first[0]}<h5>Read on below</h5>{second[0]}{footer}</article>"
        for first, second in halves
    ]
    wrapper = wrapper_of(*pages)
    assert [extract_page_text(page, wrapper) for page in pages] == [
        f"{first[1]} {second[1]}" for first, second in halves
    ]


def test_extracts_article_after_many_siblings():
    teasers = "".join(
        f"<div class={name}>teaser</div>" for name in make_class_names(300)
    )
    assert (
        extract_page_text(f"{teasers}<div class=story>{LEGAL_NOTICE}</div>")
        == LEGAL_NOTICE
    )


@pytest.mark.parametrize("depth", [70, 5000])
def test_extracts_text_from_deeply_nested_pages(depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    assert (
        extract_page_text(
            f"{open_tags}<nav>Home</nav><p>Story</p><div class=ad>Buy</div><footer>Legal</footer>"
        )
        == "Story"
    )
    assert (
        extract_page_text(
            f"<div><article><p>One</p>{open_tags}two{close_tags}<p>three</p></article></div>"
        )
        == "One two three"
    )

    rng = random.Random(5)
    samples = [make_page_without_hints(rng, 2) for _ in range(4)]
    wrapper = wrapper_of(*(open_tags + page for page, _ in samples))
    assert [extract_page_text(open_tags + page, wrapper) for page, _ in samples] == [
        text for _, text in samples
    ]
    assert open_tags in str(wrapper)


def test_boilerplate_element_collapses_to_single_term():
    menu = "".join(f"<div class={name}>{name}</div>" for name in make_class_names(600))
    assert (
        str(wrapper_of(f"<nav>{menu}</nav><p>text"))
        == "<body><nav></nav><p>#fixed</p></body>"
    )


def test_infers_template_with_over_1000_terms():
    names = make_class_names(30)
    lines = "".join(f"<p class={name}>{name}</p>" for name in names)
    template = "".join(f"<div class={name}>{lines}</div>" for name in names)
    pages = [
        f"<div class=story><p>Story {i}.</p><h5>Tell a friend</h5></div>{template}"
        for i in range(5)
    ]
    wrapper = wrapper_of(*pages)
    assert [extract_page_text(page, wrapper) for page in pages] == [
        f"Story {i}." for i in range(5)
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"fan_in": 16, "broadcast_bytes": 0}],
    ids=["broadcast", "tree and join"],
)
def test_handles_many_layouts_per_host(spark, settings):
    rng = random.Random(3)
    names = make_class_names(300)
    articles = [(name, prose(rng, 25)) for name in names * 3 + names[:1] * 100]
    layout = "<div class={0}><p>{1}</p><h5>More on {0}</h5></div><div class={0}-terms><p>{2}</p></div>"
    rows = [
        (i, "http://a.test/", layout.format(*article, LEGAL_NOTICE))
        for i, article in enumerate(articles)
    ]
    result_df = extract_main_text(
        documents(spark, rows, PAGES_SCHEMA), **settings
    ).select("page_id", "text")
    assert has_same_rows(result_df, [(i, text) for i, (_, text) in enumerate(articles)])


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        ("<nav><a href=/>Home</a></nav><article></article><div>About us</div>", ""),
        (
            "<p>un<b>bro</b>ken&nbsp;&amp;&#x1F3AC;&lt;p&gt;<br>next\n line<P>second",
            "unbroken &🎬<p> next line second",
        ),
        (
            '<script>a="</p><p>x"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes</p><script>cut',
            "yes",
        ),
        (
            "<article><header><h1>Title</h1></header>Text<aside>no</aside><footer>no</footer></article>",
            "Title Text",
        ),
        (
            "<main class=has-sidebar>a <span class=adSlot>no</span>b<p hidden>no</p><form>no</form></main>",
            "a b",
        ),
        (
            "<article>Short.</article><section id=comments><article>A longer comment.</article></section>",
            "Short.",
        ),
        (
            "<form><div class='menu-open'><main><p>Wrapped</p></main></div></form>",
            "Wrapped",
        ),
        (
            "<div class=x>one</div><div class=x>two</div><div class=cookie-notice>We use cookies</div>",
            "one two",
        ),
        (
            "<article class='post tag-cookies category-social'><h2>Baking</h2>Flour</article>",
            "Baking Flour",
        ),
        ("<blockquote>" * 5000 + "deep", "deep"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<p>open <a href='", "open"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "settings",
    [{}, {"fan_in": 3, "broadcast_bytes": 0}],
    ids=["broadcast", "tree and join"],
)
def test_site_wrapper_succeeds_where_single_page_extraction_fails(
    spark, many_partitions, settings
):
    rng = random.Random(1)
    samples = [
        make_page_without_hints(rng, n_paragraphs)
        for n_paragraphs in [1, 1, 4000] + [rng.randint(1, 9) for _ in range(30)]
    ]
    assert extract_page_text(samples[0][0]) != samples[0][1]
    cases = [
        (i, f"https://User@Plain.test:80/{i}", *sample)
        for i, sample in enumerate(samples)
    ]
    article_html = "<article><h1>Only</h1><p>story</p></article>"
    cases += [
        (50 + i, "http://mirror.test", f"<div>ad {i}</div>{article_html}", "Only story")
        for i in range(5)
    ]
    cases += [
        cases[0],
        (60, None, article_html, "Only story"),
        (None, "::", article_html, "Only story"),
        (61, cases[0][1], None, ""),
    ]
    result_df = extract_main_text(
        documents(spark, [case[:3] for case in cases], PAGES_SCHEMA), **settings
    )
    assert has_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    duplicate_html = (
        "<h1>Speech</h1><p>It began.</p><blockquote>A quoted line.</blockquote>"
    )
    articles = [(duplicate_html, "Speech It began. A quoted line.")] * 20
    articles += [
        (f"<h1>News {name}</h1><p>Story {name}.</p>", f"News {name} Story {name}.")
        for name in "abc"
    ]
    rows = [
        (
            i,
            f"http://a.test/{i}",
            f"<div>offer {i}</div><article>{body}<h6>Print this</h6></article>",
        )
        for i, (body, _) in enumerate(articles)
    ]
    result_df = extract_main_text(documents(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert has_same_rows(result_df, [(i, text) for i, (_, text) in enumerate(articles)])


def test_wrappers_do_not_depend_on_partitioning_and_cover_all_pages(spark):
    rng = random.Random(2)
    rows = [
        (i, "http://a.test/", make_page_without_hints(rng, 3)[0]) for i in range(40)
    ]
    first, second = (
        infer_wrappers(documents(spark, data, PAGES_SCHEMA), fan_in=4).collect()
        for data in (rows, rows[::-1])
    )
    assert first == second and loads(first[0].wrapper).pages == 40


def test_handles_layouts_differing_only_in_article_section():
    articles = [(name, f"Story {i}.") for i, name in enumerate(make_class_names(5) * 3)]
    pages = [
        f"<article><section class={name}><p>{text}<h5>More on {name}</h5></article>"
        for name, text in articles
    ]
    wrapper = wrapper_of(*pages)
    assert [extract_page_text(page, wrapper) for page in pages] == [
        text for _, text in articles
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0
