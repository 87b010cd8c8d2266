"""Licences, quality rules, resampling and page text against plain versions and made-up pages."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.llm import licenses, page_text, quality_rules, resampling
from stockroom.llm.page_layouts import MAIN, OTHER, page

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICES = [
    "Released under the MIT License.", "under the mit license under THE mit license", "apache license, version\n2.0",
    "Licensed under the GNU General Public License, version 3", "Licensed under CC BY-NC 4.0.", "CC BY", "the mit",
    "Permission is granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files, to deal in the Software without restriction", "under the mit", "license",
]


def test_licences(spark, odd_texts):
    rng = random.Random(3)
    texts = [*odd_texts, *NOTICES]
    texts += [f"{rng.choice(odd_texts[:60])} {notice} {rng.choice(odd_texts[:60])}" for notice in NOTICES for _ in range(3)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, labels int").repartition(4)
    frequencies = Counter(w for t in texts for w in WORD.findall((t or "").lower()))
    for row in licenses.scan_licenses(docs).collect():
        words = [w.encode() for w in WORD.findall((texts[row.doc_id] or "").lower())]
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.encode().split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        base = {label for _, label in places}
        assert row.base_labels == ",".join(sorted(base))
        found = set()
        for label, notice in licenses.TEMPLATES:
            own = set(licenses._words(notice))
            for at in range(0, len(words), licenses.BLOCK_WORDS // 2):
                if len(own & set(words[at : at + licenses.BLOCK_WORDS])) >= licenses.CONTAINMENT * len(own):
                    found.add(label)
        assert row.labels == ",".join(sorted(base | found))
        assert (row.score > 0) == bool(row.labels) and row.score <= 1
    assert frequencies["license"] == licenses.word_frequencies(docs, {b"license"})[b"license"]


def test_quality_measures(odd_docs, odd_texts):
    for row in quality_rules.measure(odd_docs).collect():
        text = odd_texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_policies_and_ablation(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (4,), (5,)], "failures long")
    assert [r[0] for r in rows.select(quality_rules.rejected("2024-base")).collect()] == [False, True, True, False, True]
    found = {r["rule"]: (r.n_failed, r.n_only) for r in quality_rules.ablation(rows, "2025-web").collect()}
    assert found["too_few_words"] == (3, 1) and found["repeated_windows"] == (1, 0) and found["symbols"] == (2, 1)


def test_resampling(spark, odd_docs, odd_texts, no_docs):
    target = odd_docs.where("doc_id < 20")
    rows = resampling.resample(odd_docs, target, 0.3).collect()
    chosen = [r for r in rows if r.selected]
    assert len(rows) == len(odd_texts) and len(chosen) == round(0.3 * len(rows))
    assert min(r.draw for r in chosen) > max(r.draw for r in rows if not r.selected)
    assert not any(r.selected for r in resampling.resample(odd_docs, no_docs, 0.0).collect())
    assert resampling.resample(no_docs, target, 0.5).count() == 0
    values = [random.Random(4).choice([-1, 1]) * random.Random(i).getrandbits(62) for i in range(50)] + [0, -1, 5, 5]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.largest(table, "v", k) for k in (1, 20, 54)] == [sorted(values)[-k] for k in (1, 20, 54)]


def test_importance_is_the_ratio_of_two_ngram_models(spark):
    """Log weights against word and word-pair counts; with this many buckets no two n-grams share one."""
    texts = ["red car red", "car part", "a part of a red car", "noise noise", "", None, "red"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    buckets = 1 << 16
    ngrams = [[g for i, w in enumerate(words) for g in (w, (words[i - 1] if i else None, w))]
              for words in ((t or "").split() for t in texts)]

    def model(chosen):
        counts = Counter(g for i in chosen for g in ngrams[i])
        return lambda g: math.log((counts[g] + 1) / (counts.total() + buckets))

    wanted, everything = model(range(3)), model(range(len(texts)))
    for row in resampling.importance(docs, docs.where("doc_id < 3"), buckets=buckets).collect():
        assert row.log_weight == pytest.approx(sum(wanted(g) - everything(g) for g in ngrams[row.doc_id]), abs=1e-9)


@pytest.fixture(scope="module")
def extractor():
    return page_text.learn_extractor(400)


def test_text_of_unseen_layouts(extractor):
    rng, exact = random.Random(99), 0
    for _ in range(150):
        html, inside = page(rng), []
        nodes = page_text.parse(html)
        for node in nodes:
            inside.append(MAIN in node.names or node.parent >= 0 and inside[node.parent] and OTHER not in node.names)
        expected = "\n".join(n.text for n, i in zip(nodes, inside) if i and n.text)
        exact += extractor.texts([re.sub(f" role=({MAIN}|{OTHER})", "", html)]) == [expected]
    assert exact >= 0.9 * 150


def test_odd_pages(spark, extractor):
    body = "<p>One &amp; two &lt;b&gt;,\n  three<br>four.</p><p>Five <a href=x>six</a> seven.<ul><li>Eight<li>nine</ul>"
    pages = [
        None, "", "<", "<html><body></body></html>", f"<nav><a href=a>Home</a></nav><article><h1>Head</h1>{body}</article><footer>&copy; me</footer>",
        f"<article>{body}<script>var a = '</p>';", f"<!-- <p>no</p> --><article>{body}</article><footer>&copy; us &am", "<div>" * 3000 + "deep",
    ]
    table = spark.createDataFrame([(i, h, 1.5) for i, h in enumerate(pages)], "page_id long, html string, text double")
    found = {r.page_id: r.text for r in page_text.extract_text(table, extractor, keep=["page_id", "text"]).collect()}
    text = "One & two <b>, three four.\nFive six seven.\nEight\nnine"
    assert [found[i] for i in range(7)] == ["", "", found[2], "", f"Head\n{text}", text, text]
    assert page_text.extract_text(table.limit(0), extractor).count() == 0
    assert table.select(F.max("page_id")).first()[0] == len(found) - 1


@pytest.mark.parametrize("icon", ['<svg class="a>b" width=9 />', "<svg/>", "<math/>", "<svg-icon name=a></svg-icon>", "<svg><text>no</text></svg>"])
def test_icons_hide_nothing_after_them(extractor, icon):
    body = "<h1>Head</h1><p>One, two, three, and four.</p><p>Five, six, seven, and eight.</p>"
    html = f"<nav>{icon}<a href=a>Home</a></nav><article>{body}</article><footer>&copy; me</footer>"
    assert extractor.texts([html]) == ["Head\nOne, two, three, and four.\nFive, six, seven, and eight."]


def test_formulas_are_part_of_their_line(extractor):
    formula = "<math><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow></math>"
    html = f"<article><h1>Head</h1><p>Here, {formula} holds, as shown.</p><p>Five, six, seven, and eight.</p></article>"
    assert extractor.texts([html]) == ["Head\nHere, x=1 holds, as shown.\nFive, six, seven, and eight."]
