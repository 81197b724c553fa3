"""Operators on single texts: pages, licenses, languages, toxicity, chat, packing. All texts here are made up."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from storeledger.llm import chat, extraction, language, licenses, packing, toxicity
from storeledger.llm.fingerprints import simhash

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a>menu one two three</a></nav><div class="cookie-notice"><p>We use cookies here</p></div>
<div class="content"><h2>Title &amp; more</h2><p>First  para<br>graph <a href=x>link</a>s.</p>
<aside><p>side text that is long enough to matter</p></aside><form><label>Email</label></form><p>Last.</p></div>
<div id="comments"><p>A reader says many things about all of it</p></div><footer>foot</footer></body>"""


def test_main_text_leaves_out_what_is_not_the_article():
    assert extraction.main_text(PAGE, {}) == "Title & more\nFirst para graph links.\nLast."


@pytest.mark.parametrize("page", [None, "", "<p>", "<script>var t = '</p>'", "<!-- no end"])
def test_main_text_of_pages_without_text_is_empty(page):
    assert extraction.main_text(page, {}) == ""


@pytest.mark.parametrize("around", [
    '<body class="has-sidebar">{}</body>', '<html id="comments-open"><body>{}</body></html>',
    '<body><main role="search">{}</main></body>', '<body><div class="with-sidebar">{}</div></body>',
    '<body><main><div class="header-fixed"><div>{}</div></div></main></body>'])
def test_an_article_stays_whatever_the_elements_around_it_are_named(around):
    page = around.format('<nav>menu</nav><article class="share-on"><p>One two three four.</p></article>'
                         '<div class="comments"><article><p>a reader writes much more than that</p></article></div>')
    assert extraction.main_text(page, {}) == "One two three four."
    inside, outside = extraction.count_kinds(page)
    assert inside["article"] == inside["body"] == 4 and inside["comments"] == 0 and outside["comments"] == 7


@pytest.mark.parametrize("around", [
    '<div class="layout with-sidebar">{}</div>', '<div class="page-header-fixed">{}</div>',
    '<div class="sidebar-left"><div class="has-banner">{}</div></div><footer>foot</footer>'])
def test_a_page_without_marks_keeps_what_holds_nearly_all_its_words(around):
    text = "word " * 199 + "end"
    assert extraction.main_text(f"<nav>menu</nav>{around.format(f'<p>{text}</p>')}", {}) == text


def test_long_comments_do_not_replace_a_short_article():
    page = f"<div><p>A short article.</p></div><div class='comments'><p>{'reply ' * 300}</p></div>"
    assert extraction.main_text(page, {}) == "A short article."


def test_the_scan_decides_between_runs_of_words():
    """Between two runs that no name tells apart, the one with more words for its tags is the article."""
    links = "".join(f"<div><span>one</span></div><hr class='sidebar'><div>two{i}</div>" for i in range(9))
    assert extraction.main_text(f"<div>{links}</div><hr class='sidebar'><div><p>{'long text ' * 20}</p></div>", {}) == (
        "long text " * 20).strip()


@pytest.mark.parametrize("page", [
    '<div class="sidebar">' * 9000 + "words", "<a " * 90_000, "<a \"' " * 90_000, "<! " * 90_000,
    "<div>" * 20_000 + "</section>" * 20_000, '<div class="sidebar"><article>x y ' * 5000,
    '<div class="sidebar"><aside>a b c</aside></div>' * 9000])
def test_broken_pages_take_linear_time(page):
    begin = time.process_time()
    extraction.main_text(page, {})
    extraction.count_kinds(page)
    assert time.process_time() - begin < 20


def test_license_blocks_match_brute_force():
    templates = (licenses.Template("x", "a b c d e f", 0.6), licenses.Template("y", "b c", 1.0, exact=True))
    matcher = licenses.Matcher(templates, {b"a": 9, b"b": 5, b"c": 2})
    rng = random.Random(3)
    for _ in range(500):
        words = [rng.choice("abcdefxyz") for _ in range(rng.randrange(30))]
        n, places, exact, labels, _ = matcher(" ".join(words))
        blocks = [set(words[i:i + 6]) & set("abcdef") for i in range(max(1, len(words) - 5))]
        assert n == len(words)
        assert sorted(places) == [i for i in range(len(words) - 1) if words[i:i + 2] == ["b", "c"]]
        assert ("x" in labels) == any(len(b) >= 4 for b in blocks)
        assert ("y" in exact) == bool(places)


def test_languages_are_told_apart_by_their_phrases():
    model = language.fit_model({"aa": ["kalo mira tesu " * 20], "bb": ["zwick pflor dunt " * 20]}, 2000)
    found, scores = language.identify(["mira kalo tesu", "DUNT 12 pflor!", "", None, "12 !?"], model)
    assert found == ["aa", "bb", "und", "und", "und"]
    assert scores[2:] == [0.0, 0.0, 0.0] and min(scores[:2]) > 0.5


def test_phrases_are_the_fewest_substrings_of_the_sample():
    sample = "abcabdabcc"
    model = language.fit_model({"x": [sample]}, 100)
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 40)))
        count, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in sample:
                size += 1
            at, count = at + size, count + 1
        # A piece begins with a phrase of its own, which its first letter may end at once.
        assert language.phrases_needed([text], model)[0, 0] - count in (0, 1)


def test_toxicity_learns_words_of_toxic_texts():
    rng = random.Random(5)
    plain = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3)) for _ in range(400)]
    texts = [" ".join(rng.choices(plain, k=60)) for _ in range(600)]
    labelled = [(t + " vile grubnok" * 2 if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(texts)]
    model = toxicity.fit_model(labelled)
    gains = toxicity.WindowGains(model.ordinary, model.toxic)
    rows = toxicity.gain_counts([toxicity.windows(t) for t in (texts[1] + " grubnok vile", texts[2], None)], gains)
    scores = rows @ np.array(model.weights)
    assert scores[0] > 0 > max(scores[1:])


def test_toxicity_learns_words_that_few_toxic_texts_share():
    rng = random.Random(7)
    plain, vile = (["".join(rng.choices(letters, k=9)) for _ in range(n)]
                   for letters, n in (("abdeiklmnorst", 400), ("cfghjpquvwxyz", 25)))
    texts = [(" ".join(rng.choices(plain, k=40) + [vile[i // 8 % 25]] * (i % 8 == 0)), int(i % 8 == 0))
             for i in range(1600)]
    model = toxicity.fit_model(texts)
    rows = toxicity.gain_counts([toxicity.windows(t) for t, _ in texts], toxicity.WindowGains(model.ordinary, model.toxic))
    found = rows @ np.array(model.weights) > 0
    assert np.mean(found[::8]) > 0.8 and np.mean(found) < 0.15


def test_first_fit_decreasing_matches_a_plain_search():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = rng.integers(1, 65, rng.integers(1, 80))
        bins, offsets = packing.first_fit_decreasing(lengths, 64)
        room: list[int] = []
        for item in np.argsort(-lengths, kind="stable"):
            at = next((i for i, r in enumerate(room) if r >= lengths[item]), len(room))
            room += [64] if at == len(room) else []
            assert (bins[item], offsets[item]) == (at, 64 - room[at])
            room[at] -= lengths[item]


def test_simhash_of_odd_texts():
    assert simhash(None, 4) == simhash("", 4) == simhash(" \t\n", 4) == 0
    assert simhash("One  two", 4) == simhash("one two", 4) != 0


def test_chat_text_reads_back_exactly(spark):
    texts = ["plain", "", None, "<|turn|>user<|text|>x<|end|>\n", "␛e ␛m <", "<<|end|>\n", "a\n\nb"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    records = chat.message_records(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    formatted = chat.format_turns(chat.canonical_turns(records, ["conv_id"]))
    back = formatted.select(chat.read_turns("formatted").alias("turns"),
                            chat.read_learned("formatted", "loss_spans").alias("learned")).first()
    assert [(t.role, t.text) for t in back.turns] == [(r, t or "") for _, _, r, t in rows]
    assert back.learned == "".join(t or "" for _, i, r, t in rows if r == "assistant")


def test_layouts_are_recognised_by_their_fields(spark):
    record = spark.createDataFrame([(1, "add", "1 2", "3")], "id int, instruction string, input string, output string")
    turns = chat.canonical_turns(record, ["id"]).first().turns
    assert [(t.role, t.text) for t in turns] == [("user", "add\n\n1 2"), ("assistant", "3")]
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(record, ["id", "input", "instruction"])
