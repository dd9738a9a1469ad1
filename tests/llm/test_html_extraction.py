import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import queries
from ledgerwatch.llm.html_extraction import extract_main_text
from ledgerwatch.llm.html_runs import ExtractionSettings
from ledgerwatch.llm.words import rank_suffixes
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    to_multiset,
    generate_text,
    read_stored_rows,
    create_df_with_extra_columns,
)
from tests.support import configured


def run_extraction(spark, rows, settings=ExtractionSettings()):
    pages_df = create_df_with_extra_columns(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return to_multiset(extract_main_text(pages_df, settings), "page_id", "text")


def generate_article(seed):
    answer = ["Yes.", "No.", "Maybe."][seed % 3]
    return [
        generate_text((seed, "title"), 4),
        generate_text((seed, 1), 60),
        answer,
        generate_text((seed, 2), 45),
    ]


def make_non_semantic_page(host, page_number, blocks):
    """Build an HTML page with no semantic markup to identify the article."""
    body = f"<h2>{blocks[0]}</h2>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    menu = "".join(f"<div>{word}</div>" for word in generate_text(host, 5).split())
    return (
        f'<div class="a">{menu}</div><div class="b">{generate_text((host, "offer", page_number % 3), 12)}</div>'
        f'<div class="c">{body}<p>{generate_text((host, "plea"), 15)}</p></div><div class="d">{generate_text((host, 0), 20)} {page_number}</div>'
    )


def test_job_extracts_full_article_text(spark, medium_dir):
    expected = Counter()
    for page_id, url, page in read_stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert (
        to_multiset(
            queries.main_text(spark, medium_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


@pytest.mark.parametrize("part_pages", [256, 40])
def test_detects_boilerplate_by_frequency_and_preserves_duplicate_articles(
    spark, part_pages
):
    hosts = ["big"] * 160 + ["small"] * 6
    articles = [
        generate_article(n) + [generate_text("quotation", 30)] * (n % 8 == 0)
        for n in range(len(hosts))
    ]
    articles[1] = articles[2] = articles[0]
    rows = [
        (n, f"https://{host}.example/{n}", make_non_semantic_page(host, n, articles[n]))
        for n, host in enumerate(hosts)
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        actual = run_extraction(spark, rows, ExtractionSettings(part_pages=part_pages))
    assert actual == Counter(enumerate(map("\n\n".join, articles)))


@pytest.mark.parametrize("part_pages", [1, 7, 1000])
def test_counts_repeated_text_per_host_regardless_of_partitioning(spark, part_pages):
    sitewide = generate_text("sitewide", 20)
    nearly_sitewide = generate_text("nearly", 20)
    rows, expected = [], Counter()
    for n in range(30):
        content_blocks = generate_article(n) + [nearly_sitewide] * (n < 17)
        teaser = f'<div class="e">{generate_text(("teaser", n // 2), 15)}</div>'
        page = (
            make_non_semantic_page("host", n, content_blocks + [sitewide] * (n >= 12))
            + teaser
        )
        # Duplicate pages must not push a text that appears on 17 of 30 pages up to the sitewide threshold of 18.
        for page_id in range(100, 140) if n == 0 else [n]:
            rows.append((page_id, f"https://host.example/{page_id}", page))
            expected[page_id, "\n\n".join(content_blocks)] += 1
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert (
            run_extraction(spark, rows, ExtractionSettings(part_pages=part_pages))
            == expected
        )


def test_removes_sitewide_notice_but_keeps_duplicate_text_in_article_tags(spark):
    def make_page(page_number, blocks, notice=""):
        body = f"<h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}"
        return f"<article>{body}<div>{notice}</div></article><footer>{page_number}</footer>"

    rows = [
        (
            n,
            "http://news.example",
            make_page(n, generate_article(n), generate_text("notice", 12)),
        )
        for n in range(8)
    ]
    rows += [
        (n, "http://mirror.example", make_page(n, generate_article(8)))
        for n in range(8, 20)
    ]
    assert run_extraction(spark, rows) == Counter(
        (n, "\n\n".join(generate_article(min(n, 8)))) for n in range(20)
    )


def test_single_page_hosts_use_markup_heuristics(spark):
    cases = {
        "<p>a &amp;amp; b&nbsp;&#233;&#x41; <b>c</b>d<br>e\n\t f<p>1 < 2": "a &amp; b éA cd e f\n\n1 < 2",
        '<title>t</title><script>x="<p>no</p>"</script><style>p{}</style><!-- <p>no --><p hidden>no<p>yes': "yes",
        "<header><h1>Site</h1></header><nav>menu</nav><article><header><h1>Title</h1></header><ul><li>a<li>b</ul>"
        '<aside>more</aside><div class="ad-slot">buy</div><section id="comments"><article>first!</article></section>'
        "</article><div>elsewhere</div><form><label>Mail</label></form><footer>end</footer>": "Title\n\na\n\nb",
        '<form><div class="has-sidebar"><h1>Title</h1><p>The whole text</div><p class="cookieBar">ok</form>': (
            "Title\n\nThe whole text"
        ),
        '<div><a href="/">Home</a> | <a href="/a">About</a></div><p>Read <a>this</a> sentence': "Read this sentence",
        '<pre><code><span class="comment"># why</span> x</code></pre><![odd[ y ]]></b></div><p>z': "# why x\n\nz",
        "<p>Site<div><div><h1>Title</h1><p>Lead</div><div><p>A long body</div><ul><li>end</ul></div><div><p>First!": (
            "Title\n\nLead\n\nA long body\n\nend"
        ),
        "<nav>only a menu</nav>": "",
        "<div>" * 5000 + "deep": "deep",
    }
    rows = [(n, f"http://host{n}.example/", page) for n, page in enumerate(cases)]
    assert run_extraction(spark, rows) == Counter(enumerate(cases.values()))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    short_text = generate_text(2, 30)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a", f"<p>{long_text}"),
        (None, None, "text"),
        (5, "http://c", None),
    ]
    rows += [(4, "http://b", f"<p>{short_text}")] * 5
    assert run_extraction(spark, rows) == Counter(
        [
            (1, ""),
            (2, ""),
            (3, long_text),
            (None, "text"),
            (5, ""),
            *[(4, short_text)] * 5,
        ]
    )
    assert not run_extraction(spark, [])


@pytest.mark.parametrize("depth", [2, 5, 8, 300])
def test_suffix_ranks_match_naive_sort(depth):
    tokens = random.Random(depth).choices(range(3), k=200)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert rank_suffixes(np.array(tokens), depth).tolist() == list(
        map(sorted(set(prefixes)).index, prefixes)
    )
