"""Joining documents whose sets of word shingles have a high Jaccard similarity.

Shingles are put in one order for the whole corpus, rare ones first. Two sets that are similar enough must then
share one of their first few shingles, their prefixes, so documents are joined on those. Before the full sets are
compared, candidates must pass

* the length filter: neither set is too small for the other;
* the positional filter: behind the places of the shared shingle, enough shingles are left for the overlap;
* the suffix filter: cut at the same pivots, the sets' parts don't differ in size by more than may be missing.

Documents with equal sets are one class, of which only one takes part in the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.storage import checkpointed, stored
from stockroom.llm.words import LOWER, hashed, slices, split_words

SHINGLE_WORDS = 5
PERCENT = 80
#: Counters that shingles share for the order of the corpus. Any order gives the same links; this one keeps
#: shingles found much oftener than a counter's average out of the prefixes.
COUNTERS = 1 << 16
#: Parts that the suffix filter compares, each counted up to 255.
PARTS = 256
#: A shingle in more prefixes than this has its documents compared with the first of them before any others.
CROWDED = 32
#: Ids that are sent to all tasks to pick out documents; more are joined by a shuffle.
SENT_IDS = 2_000_000

_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return (values ^ values >> np.uint64(29)) * _MIX ^ values


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The hashes of each text's distinct shingles in ascending order. A text of fewer words is one shingle."""
    split = split_words(texts, LOWER)
    words = hashed(split.spelled, 7)[split.codes]
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for at in range(size):
        rolled = _mixed(rolled + words[at : at + len(rolled)])
    found = []
    for start, stop in zip(split.starts[:-1].tolist(), split.starts[1:].tolist()):
        if stop - start >= size:
            own = np.sort(rolled[start : stop - size + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        else:
            own = np.zeros(min(1, stop - start), np.uint64)
            for word in words[start:stop]:
                own = _mixed(own + word + np.uint64(1))
        found.append(own)
    return found


def _per_text(work: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch], size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield work(batch, shingle_sets(batch["text"], size))

    return run


def _described(docs: DataFrame, size: int) -> DataFrame:
    """For each row the size, digest and part sizes of its set; and after each task, how often it has seen each counter."""
    names = ["doc_id", "size", "a", "b", "parts", "counter", "n"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], size)
            every = np.concatenate([*sets, np.empty(0, np.uint64)])
            seen += np.bincount((every % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            digests = [np.array([s.sum(dtype=np.uint64) for s in np.split(values, np.cumsum([len(s) for s in sets])[:-1])], np.uint64)
                       for values in (_mixed(every), _mixed(every ^ _MIX))] if sets else [[], []]
            parts = [np.minimum(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=PARTS), 255).astype(np.uint8).tobytes()
                     for s in sets]
            blank = [None] * len(sets)
            columns = [batch["doc_id"], [len(s) for s in sets], *(d.view(np.int64) for d in digests), parts, blank, blank]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        counters = np.flatnonzero(seen)
        blank = [None] * len(counters)
        yield pa.record_batch([pa.array(c, k) for c, k in zip([*[blank] * 5, counters, seen[counters]], kinds)], names)

    return docs.mapInArrow(work, "doc_id long, size int, a long, b long, parts binary, counter int, n long")


def _prefixes(docs: DataFrame, counts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(shingle, node, size, place)`` for the rarest shingles of each row, by ``counts`` of the whole corpus."""
    table = np.zeros(COUNTERS, np.int64)
    found = counts.toPandas()
    table[found["counter"]] = found["n"]
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def work(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        # a set of fewer shingles can't differ from a similar one
        lengths = np.array([len(s) - -(-len(s) * percent // 100) + 1 if len(s) * (100 - percent) >= percent else 0
                            for s in sets], np.int64)
        first = [s[np.argsort(shared.value[s % np.uint64(COUNTERS)], kind="stable")[:n]] for s, n in zip(sets, lengths)]
        row = np.repeat(np.arange(len(sets)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
        return pa.record_batch(
            [pa.array(np.concatenate([*first, np.empty(0, np.uint64)]).view(np.int64)), batch["doc_id"].take(pa.array(row)),
             pa.array(np.array([len(s) for s in sets], np.int32)[row]), pa.array(place.astype(np.int32))],
            ["shingle", "node", "size", "place"])

    return docs.mapInArrow(_per_text(work, size), "shingle long, node long, size int, place int")


def _needed(x: Column, y: Column, percent: int) -> Column:
    """The least overlap of two sets that are similar enough."""
    return F.ceil((x + y) * F.lit(percent) / F.lit(100 + percent) - 1e-9)


def _may_link(percent: int) -> Column:
    """The length and positional filters for rows ``x`` and ``y`` that share a shingle."""
    long = F.greatest("x.size", "y.size") * percent <= F.least("x.size", "y.size") * 100
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) + 1
    return long & (left >= _needed(F.col("x.size"), F.col("y.size"), percent))


def _pairs(x: DataFrame, y: DataFrame, condition: Column) -> DataFrame:
    return x.alias("x").join(y.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & condition).select(
        F.least("x.node", "y.node").alias("src"), F.greatest("x.node", "y.node").alias("dst")).distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` that pass the suffix filter and are similar enough; each is compared once."""
    x, y = (nodes.select(F.col("node").alias(end), F.col("size").alias(f"{end}_size"), F.col("parts").alias(f"{end}_parts"))
            for end in ("src", "dst"))
    missing = F.col("src_size") + F.col("dst_size") - 2 * _needed(F.col("src_size"), F.col("dst_size"), percent)

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[side].to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int16)
                          for side in ("src_parts", "dst_parts"))
            apart = np.abs(one - other).sum(1, dtype=np.int64)
            yield batch.select(["src", "dst"]).filter(pa.array(apart <= batch["missing"].to_numpy()))

    likely = checkpointed(pairs.join(x, "src").join(y, "dst").select("src", "dst", "src_parts", "dst_parts", missing.cast("long").alias("missing"))
                          .mapInArrow(suffixes, "src long, dst long"))
    wanted = checkpointed(likely.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted

    def listed(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([batch["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_per_text(listed, size), "node long, shingles binary")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch["one"], batch["other"]):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                a, b = (a, b) if len(a) <= len(b) else (b, a)
                both = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                similar.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(similar, pa.bool_()))

    return (likely.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("one")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("other")), "dst")
            .select("src", "dst", "one", "other").mapInArrow(compare, "src long, dst long"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                      percent: int = PERCENT, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """The classes of rows with equal shingle sets, and links between similar classes.

    Words stand between ASCII white space, A-Z in lower case; a set has a text's distinct runs of ``shingle`` words, or
    all its words if they are fewer. Returns ``(doc_id, n_shingles, node)`` for each row, where ``node`` is the least id
    with the same set, or the row's own id if it has no words; and links ``(src, dst)`` between nodes whose Jaccard
    similarity is ``percent`` or more. Rows that repeat an id are linked with whatever one of them is similar to.

    All nodes that are similar are linked directly or through others; pairs already joined that way are left out
    where more than ``crowded`` nodes share a shingle. There, all are compared with the one that has the fewest rarer
    shingles, usually the text that the others were copied from, and then with those still in other components.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = stored(_described(rows, shingle), "shingle-sets")
    own = found.where("size is not null")
    nodes = checkpointed(own.where("size > 0").groupBy("size", "a", "b").agg(F.min("doc_id").alias("node"), F.first("parts").alias("parts")))
    classes = own.join(nodes.drop("parts"), ["size", "a", "b"], "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("node", "doc_id").alias("node"))
    counts = found.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n"))
    prefixes = stored(_prefixes(rows, counts, shingle, percent), "prefixes")
    repeated = prefixes.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    shared = stored(prefixes.join(repeated, "shingle").join(nodes.select("node", "size"), ["node", "size"], "left_semi"), "shared")
    often = shared.groupBy("shingle").agg(F.count("*").alias("n"), F.min(F.struct("place", "node", "size")).alias("head")).where("n > 1")
    shared = stored(shared.join(often, "shingle"), "often-shared")
    few, many = shared.where(F.col("n") <= crowded), shared.where(F.col("n") > crowded)
    fits = _may_link(percent)
    heads = many.where(F.col("node") == F.col("head.node")).select("shingle", "node", "size", "place")
    first = checkpointed(_pairs(few, few, (F.col("x.node") < F.col("y.node")) & fits).union(
        _pairs(heads, many, (F.col("x.node") != F.col("y.node")) & fits)).distinct())
    links = checkpointed(_verified(first, nodes, rows, shingle, percent))
    # what is left in crowded places: nodes not yet in the component of the first one, with all in other components
    components = connected_components(links)
    placed = many.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = placed.where(F.col("node") == F.col("head.node")).select("shingle", F.col("component").alias("main"))
    placed = stored(placed.join(main, "shingle").select("shingle", "node", "size", "place", "component", "main"), "placed")
    apart = placed.where("component <> main")
    rest = _pairs(apart, placed, (F.col("x.component") != F.col("y.component")) & fits
                  & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))).join(
        first, ["src", "dst"], "left_anti")
    return classes, links.union(_verified(rest, nodes, rows, shingle, percent)).distinct()


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row; the component is the least id reachable over links.

    As only components count, every shared shingle is treated as a crowded one, which saves most comparisons.
    """
    classes, links = similar_documents(docs, doc_id, text, shingle, percent, crowded=1)
    repeated = classes.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    same = classes.join(repeated, "doc_id").select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    components = connected_components(links.union(same))
    return classes.join(components, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
