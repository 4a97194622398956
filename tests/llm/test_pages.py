"""Main-text extraction using page diffs and markup heuristics."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrsync.llm.page_diff import find_lcs_indices, extract_main_text
from attrsync.llm.page_lines import extract_visible_lines
from attrsync.llm.queries import extract_page_texts
from tests.llm.corpus import collect_by_id, generate_prose
from tests.support import to_multiset, make_df

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_HTML = "<h1>Title</h1><p>First paragraph of the story.</p><p>Second paragraph of the story.</p>"
ARTICLE_TEXT = "Title\nFirst paragraph of the story.\nSecond paragraph of the story."
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "<nav>Only a menu</nav>": "",
    "plain &lt;text&gt; a < b": "plain <text> a < b",
    "<p>A&nbsp;&amp;\n <B>b</b>c&#233;<br>d<p>e<ul><li>f<li>g</ul><p title='>'>h</span></p><a href='": (
        "A & bcé\nd\ne\nf\ng\nh"
    ),
    f"<title>T</title><script>x='</p>'</script><!-- <p>no --><style>p{{}}</style>{ARTICLE_HTML}<p hidden>no": ARTICLE_TEXT,
    "<header><h1>Site</h1></header><div class='cookieBar'>Yes</div>"
    f"<main>{ARTICLE_HTML}<form>Mail</form></main><aside>Side</aside>": ARTICLE_TEXT,
    f"<form><div class='page has-sidebar'><nav>Menu</nav>{ARTICLE_HTML}<footer>End</footer></div></form>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<div class='ad'>Buy</div><article><p>{'A comment. ' * 20}</article></article>": ARTICLE_TEXT,
    f"<article><header><h1>Title</h1><p>By someone</p></header>{ARTICLE_HTML[14:]}<button>Share</button></article>": ARTICLE_TEXT,
    f"<div>{ARTICLE_HTML}<ul><li><a href='/1'>Another story</a></ul></div>"
    "<div><p>A reader's own long opinion on it.</div>": ARTICLE_TEXT,
    f"<div><h1>Site</h1></div><div>{ARTICLE_HTML}</div>": ARTICLE_TEXT,
    f"<form><nav>Menu</nav>{ARTICLE_HTML[14:]}</form>": ARTICLE_TEXT.removeprefix(
        "Title\n"
    ),
    f"<div class='left-side'>{ARTICLE_HTML}</div><div class='right-side'>{'<p>Elsewhere.' * 20}</div>": ARTICLE_TEXT,
    f"<main><section>{ARTICLE_HTML}</section><section><p>More.</section></main><div>Imprint</div>": f"{ARTICLE_TEXT}\nMore.",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "&#" + "1" * 5000: "deep\ufffd",
}


def make_non_semantic_page(page_id, host):
    """Build a page row whose markup does not distinguish boilerplate from article text."""
    lines = generate_prose(150, page_id).split("\n")
    paragraphs = "".join(
        f"<p>{line}</p>"
        for line in [
            f"Welcome to {host}",
            lines[0],
            "Please subscribe",
            *lines[1:],
            "Imprint",
        ]
    )
    return page_id, f"https://{host}/news/{page_id}", f"<div>{paragraphs}</div>"


@settings(database=None, deadline=None)
@given(st.text("abcd", max_size=25), st.text("abcx", max_size=25))
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        prev_lengths = list(lengths)
        for i, right_char in enumerate(right):
            lengths[i + 1] = max(
                lengths[i],
                prev_lengths[i + 1],
                prev_lengths[i] + (left_char == right_char),
            )
    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert len(set(indices)) == lengths[-1] and all(
        left[i] in right_iter for i in indices
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/ \"'=x&",
                "<p>",
                "</p>",
                "<li>",
                "<article>",
                "</div>",
                "<header>",
                "<h1>",
                "<!--",
                "<svg/>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(fragments):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in extract_visible_lines("".join(fragments))
    )


def test_page_without_diff_partners_falls_back_to_markup_heuristics(spark):
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, None, markup) for page_id, markup in enumerate(SINGLE_PAGE_CASES)],
    )
    results = collect_by_id(extract_main_text(pages), "page_id")
    assert [
        results[page_id]["text"] for page_id in range(len(SINGLE_PAGE_CASES))
    ] == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("partners", [1, 6])
def test_diff_removes_unmarked_boilerplate_across_partition_boundaries(spark, partners):
    rows = [
        make_non_semantic_page(
            page_id, "large.test" if page_id < 300 else f"small{page_id // 2}.test"
        )
        for page_id in range(320)
    ]
    results = collect_by_id(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows), partners), "page_id"
    )
    assert {page_id: row["text"] for page_id, row in results.items()} == {
        page_id: generate_prose(150, page_id) for page_id in range(320)
    }
    assert all(
        len(results[page_id]["partner_ids"]) == partners for page_id in range(300)
    )
    assert all(
        abs(partner_id - page_id) <= partners
        for page_id, row in results.items()
        for partner_id in row["partner_ids"]
    )


def test_duplicate_articles_are_not_removed_as_boilerplate(spark):
    rows = [make_non_semantic_page(page_id, "site.test") for page_id in (1, 5, 9)]
    rows += [
        rows[1],
        *((None, f"https://site.test/news/5?copy={i}", rows[1][2]) for i in range(2)),
    ]
    texts_df = extract_main_text(
        make_df(spark, f"{PAGE_SCHEMA}, text int, own int", rows)
    ).select("page_id", "text")
    assert to_multiset(texts_df) == to_multiset(
        [(row[0], generate_prose(150, row[0] or 5)) for row in rows]
    )
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("query", ["", "?copy={}"])
def test_each_duplicate_is_diffed_against_nearest_distinct_pages(spark, query):
    other_ids, (_, url, markup) = (1, 2, 8, 9), make_non_semantic_page(5, "site.test")
    rows = [make_non_semantic_page(page_id, "site.test") for page_id in other_ids]
    rows += [
        (
            copy_id,
            url + query.format(copy_id),
            f"{markup}<aside>Advert {copy_id}</aside>",
        )
        for copy_id in range(100, 500)
    ]
    results = collect_by_id(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "page_id"
    )
    copy_results = {
        (results[copy_id]["text"], *sorted(results[copy_id]["partner_ids"]))
        for copy_id in range(100, 500)
    }
    assert copy_results == {(generate_prose(150, 5), *other_ids)}
    assert all(
        (results[page_id]["text"], len(results[page_id]["partner_ids"]))
        == (generate_prose(150, page_id), 4)
        for page_id in other_ids
    )


def test_near_duplicates_count_as_one_partner_and_changed_recrawl_stays_eligible(spark):
    def make_page(page_id, path, story_id):
        body = f"<p>Welcome</p><h1>Story {story_id}</h1><p>{generate_prose(150, story_id)}</p><p>Seen {page_id} times</p>"
        return page_id, f"https://site.test/{path}", f"<div>{body}</div>"

    rows = [
        *(make_page(page_id, f"1?copy={page_id}", 1) for page_id in range(60)),
        make_page(60, "1?copy=0", 2),
    ]
    results = collect_by_id(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows), 1), "page_id"
    )
    assert [results[page_id]["partner_ids"] for page_id in range(1, 61)] == [
        [60]
    ] * 59 + [[1]]
    assert all(results[page_id]["text"].startswith("Story") for page_id in range(1, 61))


def test_line_inside_article_tag_is_removed_only_if_every_partner_has_it(spark):
    def make_page(page_id):
        quote = "<p>A much quoted line.</p>" if page_id else ""
        return (
            page_id,
            f"http://a.test/{page_id}",
            f"<article><h1>Story {page_id}</h1>{quote}<p>Follow us.</p></article>",
        )

    texts_df = extract_main_text(
        make_df(spark, PAGE_SCHEMA, list(map(make_page, range(5))))
    ).select("text")
    assert to_multiset(texts_df) == to_multiset(
        [
            ("Story 0",),
            *((f"Story {page_id}\nA much quoted line.",) for page_id in range(1, 5)),
        ]
    )


def test_query_extracts_articles_from_sample_data(spark, sample_data):
    results = collect_by_id(extract_page_texts(spark, sample_data), "page_id")
    for page in pq.read_table(f"{sample_data}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        article = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (
            results[page["page_id"]]["text"],
            results[page["page_id"]]["n_chars"],
        ) == (article, len(article))
