"""Similar documents against all pairs. Near copies are made by changing words of invented texts."""

import random
import re
from itertools import combinations

import pytest

from stockroom.llm import shingle_join
from stockroom.llm.components import connected_components
from tests.llm.conftest import prose


def plain_set(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts: dict, size: int, percent: int) -> dict:
    sets = {i: plain_set(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.fixture(scope="module")
def copies(odd_texts):
    """Odd texts, and crowded families: copies of copies with a few words changed, added or dropped."""
    rng = random.Random(8)
    texts = list(odd_texts)
    for length in (30, 60, 200):
        family = [prose(rng, length).split()]
        for _ in range(70):
            words = list(rng.choice(family[:4] if rng.random() < 0.5 else family))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(["new", "word", f"w{rng.randint(0, 99)}", "x y", ""])
            family.append(words)
        texts += [" ".join(words) for words in family]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("size", "percent", "crowded"), [(3, 90, 32), (5, 80, 1), (3, 50, 8)])
def test_groups_match_all_pairs(spark, copies, size, percent, crowded):
    rows = spark.createDataFrame([(i, t, 0.5, "x") for i, t in copies.items()], "doc_id long, text string, size double, node string")
    classes, links = shingle_join.similar_documents(rows.repartition(4), shingle=size, percent=percent, crowded=crowded)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {r.doc_id: (r.n_shingles, found.get(r.node, r.node)) for r in classes.collect()} == plain_groups(copies, size, percent)


def test_repeated_ids_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(1, "one two three"), (1, "a b c d e f"), (2, "A b c d e f"), (3, "q r s"), (4, None), (5, "")],
                                 "doc_id long, text string")
    found = shingle_join.similar_groups(rows, shingle=3, percent=90).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (1, 4, 1), (2, 4, 1), (3, 1, 3), (4, 0, 4), (5, 0, 5)]
    assert shingle_join.similar_groups(no_docs).count() == 0
