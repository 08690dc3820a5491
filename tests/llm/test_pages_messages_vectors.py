"""Article texts, conversations and nearest vectors."""

import numpy as np
import pytest

from jobscope.llm.html_text import extract_pages, main_text
from jobscope.llm.neighbours import nearest_vectors
from jobscope.llm.quotations import build_conversations

PARAGRAPH = "This is a made up sentence, long enough to count, and it has commas."


@pytest.mark.parametrize(("html", "text"), [
    (f"<nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Title</h1><p>{PARAGRAPH}<br>More &amp;\n more</p><p>Short.</p></article>"
     f"<footer>&copy; {PARAGRAPH}</footer>", f"Title\n{PARAGRAPH} More & more\nShort."),
    (f"<div id=main><p>{PARAGRAPH}<p>{PARAGRAPH} <b>Bold</b>!</div><div class='comments'><p>{PARAGRAPH * 4}</p></div>",
     f"{PARAGRAPH}\n{PARAGRAPH} Bold!"),
    (f"<script>var x='<p>{PARAGRAPH}</p>'</script><style>p{{}}</style><!-- <p>no</p> --><p>{PARAGRAPH}</p>", PARAGRAPH),
    (f"<body><div class=sidebar><p>{PARAGRAPH}</div><form><p>{PARAGRAPH}</form><div><div><p>{PARAGRAPH}</p></div></div>", PARAGRAPH),
    ("just text", "just text"), ("", ""), (None, ""), ("<p>", ""), ("<p title=don't>a < b</p>", "a < b"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("wrapper", ["div style='overflow:hidden'", "div data-id=menu data-note='class=ad'", "div class='with-sidebar'",
                                     "div id=has-comments", "div class='layout nav-left'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_keep_their_article(wrapper, inner):
    comments = f"<div id=comments><article><p>{PARAGRAPH * 9}</p></article></div>"
    page = f"<{wrapper}><{inner}><h1>Title</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></{inner}><div class=sidebar><p>{PARAGRAPH}</p></div>{comments}</div>"
    assert main_text(page) == main_text(f"<body>{page}{comments}") == f"Title\n{PARAGRAPH}\n{PARAGRAPH}"


def test_short_articles_keep_their_place():
    comments = f"<div id=comments><article><p>{PARAGRAPH * 9}</p></article></div>"
    assert main_text(f"<div class=with-sidebar><article><p>Nice photo!</p></article></div>{comments}") == "Nice photo!"
    assert main_text(f"<div class=has-comments><article><p>{PARAGRAPH}</p></article>{comments}</div><p>Bye</p>") == PARAGRAPH
    assert main_text(f"<div class=ad>{PARAGRAPH}</div><article><h1>Title</h1><p>Short.</p></article>") == "Title\nShort."
    assert main_text(f"<main><h1>Title</h1><div class=with-sidebar><p>{PARAGRAPH}</p></div></main>") == f"Title\n{PARAGRAPH}"


def test_hidden_elements_are_left_out():
    hidden = "".join(f"<div {how}><article><p>{PARAGRAPH * 3}</p></article></div>" for how in ("hidden", "class=x hidden=''", "aria-hidden=true"))
    assert main_text(f"{hidden}<div aria-hidden=false><p>{PARAGRAPH}</p></div>") == PARAGRAPH


@pytest.mark.parametrize("outer", ["article", "main"])
@pytest.mark.parametrize("inner", ["section", "div", "blockquote"])
def test_articles_are_kept_whole(outer, inner):
    long, short = ", ".join(["some made up words of a long paragraph"] * 8), ", ".join(["a shorter paragraph of some seventy characters, more or less"] * 2)
    first = "".join(f"<p>{long}</p>" for _ in range(5))
    page = (f"<div><p>Elsewhere</p></div><{outer}><h1>Title</h1><{inner}>{first}</{inner}><h2><a href='#b'>Second part</a></h2><p>Brief.</p>"
            f"<ul><li>One<li>Two</ul><{inner}><p>{short}</p></{inner}><ul><li><a href='/t'>Tag</a></ul><div class=share><p>{short}</p></div></{outer}>")
    assert main_text(page) == "\n".join(["Title", *[long] * 5, "Second part", "Brief.", "One", "Two", short])


def test_site_headers_go_and_article_headers_stay():
    article = f"<article><header><h1>Title</h1><p>By Ann</p></header><p>{PARAGRAPH}</p></article>"
    assert main_text(f"<header><p>Acme Daily News</p></header>{article}") == f"Title\nBy Ann\n{PARAGRAPH}"
    assert main_text(f"<header><h2>Acme Daily News</h2></header><div><p>{PARAGRAPH}</p></div>") == PARAGRAPH


def test_linked_paragraphs_of_an_article_stay():
    linked = "<a href='/r'>The full report of the committee, with all its figures,</a> is out."
    page = f"<article><section><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></section><p>{linked}</p><ul><li><a href='/t'>Tag</a></ul></article>"
    assert main_text(page) == f"{PARAGRAPH}\n{PARAGRAPH}\nThe full report of the committee, with all its figures, is out."


@pytest.mark.parametrize(("inline", "text"), [("<svg viewBox='0 0 1 1'><title>Icon</title><path d='M0'/></svg>", ""), ("<svg/>", ""), ("<math><mi>x</mi>=<mn>2</mn></math>", "x=2"),
                                              ("<label>so called</label>", "so called"), ("<button>Copy</button>", ""), ("<input type=text>", "")])
def test_inline_elements_do_not_split_a_paragraph(inline, text):
    assert main_text(f"<article><p>{PARAGRAPH} Here {inline} goes on.</p></article>") == f"{PARAGRAPH} Here {text} goes on.".replace("  ", " ")


def test_a_form_around_the_page_keeps_its_article():
    assert main_text(f"<form id=aspnet><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><form><p>Sign up</p></form></form>").startswith(f"{PARAGRAPH}\n{PARAGRAPH}")
    assert main_text(f"<article><p>{PARAGRAPH}</p></article><form><p>{PARAGRAPH}</p><input></form>") == PARAGRAPH


def test_links_outweigh_length():
    links = "".join(f"<p><a href='/{k}'>{PARAGRAPH}</a></p>" for k in range(20))
    assert main_text(f"<div>{links}</div><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>") == f"{PARAGRAPH}\n{PARAGRAPH}"


def test_pages_keep_every_row(spark):
    rows = [(1, "u", f"<p>{PARAGRAPH}é</p>", "old"), (1, "u", f"<p>{PARAGRAPH}é</p>", "old"), (None, None, None, None), (3, "v", "<b>" * 9000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((str(r["page_id"]), r["text"], r["n_chars"]) for r in extract_pages(pages).collect())
    assert found == [("1", PARAGRAPH + "é", len(PARAGRAPH) + 1)] * 2 + [("3", "", 0), ("None", "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0


def test_messages_of_one_turn_have_their_own_answers(spark):
    # Messages made up for this test.
    rows = [(1, 0, "ann", "Shall we meet?"), (1, 1, "bob", "> Shall we meet?\nYes."), (1, 1, "cid", "By the way"), (1, 2, "dan", "> By the way\nWhat?"),
            (1, 2, "eve", "> Yes.\nFine.")]
    found = build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["role"], r["thread"], r["depth"], r["reply_to"]) for r in found) == [
        ("ann", 0, 0, None), ("bob", 0, 1, 0), ("cid", 1, 0, None), ("dan", 1, 1, 1), ("eve", 0, 2, 1)]


def test_conversations_follow_their_quotations(spark):
    # Messages made up for this test.
    rows = [(1, 0, "ann", "Shall we meet?\nOn Monday?"), (1, 1, "bob", "ann wrote:\n> Shall we meet?\n> On Monday?\n\nYes."),
            (1, 2, "cid", "> On  monday?\nNo!"), (1, 3, "ann", "bob wrote:\n>> Shall we meet?\n>> On Monday?\n> Yes.\n\nFine."),
            (1, 4, "dan", "Other topic"), (1, 5, "eve", "> > Other topic\n> lost words\nIndeed"), (1, 6, "fay", "> never said\nHm"),
            (2, 0, "ann", None), (2, 0, "ann", None), (2, 1, "bob", "> Yes.\nNot here"), (None, 1, "x", "Shall we meet?"), (3, None, "y", "> a")]
    found = build_conversations(spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, depth int")).collect()
    by = {(r["conv_id"], r["turn"]): (r["thread"], r["depth"], r["reply_to"], r["text"]) for r in found}
    assert by == {(1, 0): (0, 0, None, "Shall we meet?\nOn Monday?"), (1, 1): (0, 1, 0, "Yes."), (1, 2): (0, 1, 0, "No!"),
                  (1, 3): (0, 2, 1, "Fine."), (1, 4): (4, 0, None, "Other topic"), (1, 5): (4, 1, 4, "Indeed"), (1, 6): (6, 0, None, "Hm"),
                  (2, 0): (0, 0, None, ""), (2, 1): (1, 0, None, "Not here"), (None, 1): (1, 0, None, "Shall we meet?"), (3, None): (None, 0, None, "")}
    assert len(found) == len(by)
    places = [(r["conv_id"], r["thread"], r["turn"]) for r in found if r["conv_id"] == 1]
    assert places == sorted(places)


def test_long_reply_chain_has_one_thread(spark):
    rows = [(1, 0, "a", "text 0")] + [(1, k, "a", f"> text {k - 1}\ntext {k}") for k in range(1, 40)]
    found = build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["thread"], r["depth"]) for r in found] == [(0, k) for k in range(40)]
    assert build_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((5, 24))
    vectors = np.concatenate([rng.standard_normal((300, 24)), centres[rng.integers(5, size=300)] + 0.1 * rng.standard_normal((300, 24))]).astype(np.float32)
    vectors[200:260] = vectors[20]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] * 24), (1080, [1.0, 2.0]), (None, rows[0][1]), (0, rows[0][1]), (1100, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    found = {}
    for r in nearest_vectors(table, table["vec_id"] % 20 == 0, k=5, shard_rows=150, block_rows=10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    exact = vectors.astype(float)
    unit = exact / np.sqrt((exact * exact).sum(axis=1, keepdims=True))
    assert set(found) == set(range(0, 600, 20))
    right = 0
    for query, near in found.items():
        score = unit @ unit[query]
        score[query] = -9
        best = np.lexsort((np.arange(600), -score.round(12)))[:5]
        right += len({i for i, _ in near.values()} & set(best.tolist()))
        assert all(abs(s - score[i]) < 1e-12 for i, s in near.values())
    assert right >= 0.95 * 5 * len(found)
    assert [found[20][k][0] for k in range(1, 6)] == [200, 201, 202, 203, 204]
    assert nearest_vectors(table.limit(0), table["vec_id"] == 0).count() == 0
