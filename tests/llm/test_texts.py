"""Benchmark overlap, classifiers and page text."""

import math
import random
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from konbini.llm.benchmark_overlap import benchmark_overlap
from konbini.llm.page_text import _looks, _places, page_model, parse_page
from konbini.llm.quality_trees import grow_trees
from konbini.llm.table_queries import run_document_quality, run_document_toxicity
from konbini.llm.toxicity import toxicity_model


def _words(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c if c.isalnum() or ord(c) > 127 else " " for c in text or "").split()


def test_benchmark_overlap_against_search(spark):
    pick, names = random.Random(4), "red Blue gré-en x1 tea".split()
    def say(n):
        return " ".join(pick.choice(names) + pick.choice(["", ",", "\n"]) for _ in range(n))

    items = [(f"i{i}", say(pick.randint(1, 8))) for i in range(12)] + [("none", None), ("empty", " .")]
    texts = [(i, say(pick.randint(0, 60))) for i in range(40)] + [(90, None), (91, "")]
    overlap = benchmark_overlap(spark.createDataFrame(items, "item string, text string"), "item", "text", 4)
    docs = spark.createDataFrame(texts, "id int, text string").withColumn("items", F.lit(0))
    found = {r["id"]: r["o"] for r in docs.select("id", overlap(F.col("text")).alias("o")).collect()}
    for key, text in texts:
        words, hit, ids = _words(text), set(), set()
        for item, item_text in items:
            parts = _words(item_text)
            for at in range(max(1, len(parts) - 3) if parts else 0):
                window = parts[at : at + 4]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        ids.add(item)
        got = found[key]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(ids))
        assert sum(len(_words(text[p["start"] : p["end"]])) for p in got["passages"]) == len(hit)


def test_benchmark_size_is_checked(spark):
    items = spark.createDataFrame([("a", "one two three")], "item string, text string")
    with pytest.raises(ValueError, match="max_words"):
        benchmark_overlap(items, "item", "text", max_words=2)


def _accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels.where(f"{label} IS NOT NULL"), "doc_id").select("predicted", label).collect()
    return sum(r["predicted"] == r[label] for r in rows) / len(rows)


def test_classifiers_on_held_out_labels(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    assert _accuracy(run_document_quality(spark, tables), labels, "quality") > 0.98
    assert _accuracy(run_document_toxicity(spark, tables), labels, "toxic") > 0.97


def test_classifier_without_examples_and_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "a b"), (None, "c")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, None), (5, 1)], "doc_id int, toxic int")
    score = toxicity_model(docs, labels, "doc_id", "text", "toxic")
    assert [r[0] for r in docs.select(score(F.col("text"))).collect()] == [0.5] * 4


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).uniform(size=(4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    trees = grow_trees(rows[:3000], labels[:3000])
    assert ((trees.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


# Made-up pages.
_LINE = "Boats stayed in the harbour while the rain fell on the market."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        (f"<main><h1>T</h1><p>{_LINE}<aside><p>More</p></aside><p>x<b>y</b>\n z</main><footer>f</footer>", f"T {_LINE} xy z"),
        (f"<div class=cookie-notice><p>{_LINE}</p></div><article><p>{_LINE}</p></article>", _LINE),
        (f"<article><p>{_LINE}</p></article><section id=comments><h2>C</h2><p>{_LINE}</p></section>", _LINE),
        (f"<nav><a href=/>Home</a></nav><div><p>{_LINE}</p></div><form><p>Sign up</p></form>", _LINE),
        (f'<script>var t="</p>";</script><p>{_LINE}<!-- <p>no</p> -->', _LINE),
        ("<div>" * 300 + "deep", "deep"),
        (f'<datalist id=d><option value="x"><option value="y">No</datalist><article><p>{_LINE}</p></article>', _LINE),
        (f'<svg class="i" /><article><p>{_LINE}</p></article><svg><path d="M0"/></svg>', _LINE),
        (f"<svg><title/><g><text>No</text></g></svg><article><p>{_LINE}</p></article><title>No</title>", _LINE),
        (f"<div><select><optgroup><option>No<option>No</div><article><p>{_LINE}</p></article>", _LINE),
        (f"<option>No<article><p>{_LINE}</p></article>", _LINE),
        (f"<article><p>{_LINE}<template><p>No</p><a>No</template> x<object><b>No</b></object>y</p></article>", f"{_LINE} xy"),
    ],
)
def test_main_text(html, text):
    assert page_model().text(html) == text


_ARTICLE = f"<h1>A title</h1><p>{_LINE}</p><p>{_LINE} {_LINE}</p>"
_ARTICLE_TEXT = f"A title {_LINE} {_LINE} {_LINE}"
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul>'


@pytest.mark.parametrize("attribute", ["class", "id"])
@pytest.mark.parametrize(
    "name", "page news lead prose primary column mw-parser-output longform richtext field-item node paper chapter grid-item xk29 центр".split()
)
def test_articles_under_unfamiliar_names_are_found(attribute, name):
    html = f'<body><div class="menu">{_MENU}</div><div {attribute}="{name}">{_ARTICLE}</div><footer><p>About us</p></footer></body>'
    assert page_model().text(html) == _ARTICLE_TEXT


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ('<div class="content">', "</div>"), ("", "")])
@pytest.mark.parametrize("other", ['div class="comments"', 'section id="comments"', 'div class="sidebar"', "footer"])
def test_boilerplate_longer_than_the_article_goes(start, end, other):
    html = f"<body><nav>{_MENU}</nav>{start}{_ARTICLE}{end}<{other}>{f'<p>{_LINE}</p>' * 12}</{other.split()[0]}></body>"
    assert page_model().text(html) == _ARTICLE_TEXT


def test_stray_quotes_and_unclosed_tags():
    text = page_model().text
    assert text('<article class="x"">One two</article>') == "One two"
    assert text("<p title=don't>One</p><p>it's two</p>") == "One it's two"
    assert text('<div title="a > b">One</div>') == "One"
    assert text("One <a two") == "One"
    started = time.monotonic()
    assert text("<a " * 350_000) == text("<!" * 500_000) == ""
    assert time.monotonic() - started < 5


def test_chances_equal_a_count_over_all_labellings():
    model = page_model()
    html = f'<nav>{_MENU}</nav><div class="x"><p>{_LINE}</p><aside><p>More</p></aside></div>'
    blocks = parse_page(html).blocks
    odds = [sum(model.looks.get(look, 0.0) for look in looks) for looks in _looks(blocks)]
    total, on = 0.0, [0.0] * len(blocks)
    for rest in product((0, 1), repeat=len(blocks) - 1):
        states, weight = (1, *rest), 1.0
        for i, (block, place) in enumerate(zip(blocks, _places(blocks))):
            if i:
                weight *= model.moves[place][states[block.parent]][states[i]] * math.exp(odds[i] * states[i])
        total += weight
        on = [chance + weight * state for chance, state in zip(on, states)]
    assert model.chances(blocks) == pytest.approx([chance / total for chance in on])
