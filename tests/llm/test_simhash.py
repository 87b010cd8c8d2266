"""SimHash groups against all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from stockroom.llm import simhash
from stockroom.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: dict[int, int], distance: int) -> dict[int, int]:
    """Least node of each node's group, by flooding over all close pairs."""
    left, found = set(nodes), {}
    while left:
        start = min(left)
        reached, todo = {start}, [start]
        while todo:
            a = todo.pop()
            close = {b for b in left - reached if (nodes[a] ^ nodes[b]).bit_count() <= distance}
            reached |= close
            todo += close
        left -= reached
        found.update(dict.fromkeys(reached, start))
    return found


def test_near_duplicates_match_all_pairs(odd_docs, odd_texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(odd_texts)}
    expected = groups(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}


def test_links_connect_every_close_pair(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(50)}
    for base in list(values)[:20]:  # dense clusters, and single neighbours at every distance
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(12)}
    nodes = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame(
        [(n, v - (1 << 64) if v >> 63 else v) for n, v in nodes.items()], "node long, fingerprint long").cache()
    for distance, segments, crowded in ((2, 8, 64), (2, 8, 3), (2, 16, 64), (3, 8, 64), (3, 8, 2), (0, 8, 64)):
        links = simhash.close_fingerprints(frame, distance, segments, crowded).cache()
        assert all((nodes[a] ^ nodes[b]).bit_count() <= distance for a, b in links.collect())
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert {n: found.get(n, n) for n in nodes} == groups(nodes, distance), (distance, segments, crowded)


def test_repeated_ids_form_one_document(spark):
    rows = spark.createDataFrame([(1, "one two three"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "q r s")],
                                 "doc_id long, text string")
    found = simhash.near_duplicates(rows).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 1), (2, 1), (3, 3)]


def test_long_chains_and_empty_graphs(spark):
    chain = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component for r in connected_components(chain).collect()} == {0}
    assert connected_components(chain.limit(0)).count() == 0


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []
