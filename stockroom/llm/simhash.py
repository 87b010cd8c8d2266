"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found with the pigeonring principle: cut
both into ``segments`` round a ring; if they differ in at most ``distance`` bits, then from
some segment on, every chain of ``l`` segments differs in at most ``l * distance / segments``
bits. The first segments of that chain are equal, which makes them a join key; the longer
chains then prune candidates before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.storage import checkpointed
from stockroom.llm.words import LOWER, raw_texts, slices

SHINGLE_WORDS = 3
DISTANCE = 2
SEGMENTS = 8
#: Keys shared by more fingerprints than this are resolved through common neighbours instead of pairs.
CROWDED = 64
_HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of their hashes have it."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, 0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long. Null texts get 0."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in raw_texts(batch["text"])], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        work, "doc_id long, fingerprint long")


def _turned(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def close_fingerprints(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS,
                       crowded: int = CROWDED) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values, each with one ``node``. ``segments`` divides 64;
    more segments make longer, more selective keys and more rows. A key shared by more than
    ``crowded`` fingerprints would mean too many pairs: those fingerprints are linked through
    the values half the distance away from both, which needs rows in proportion to them only.
    """
    width = 64 // segments
    equal = next((n for n in range(1, segments) if (n + 1) * distance >= segments), segments)
    keys = prints.select("node", "fingerprint", F.posexplode(F.array(*(
        F.shiftrightunsigned(_turned(F.col("fingerprint"), i * width), 64 - equal * width) for i in range(segments)
    ))).alias("start", "key"))
    sizes = keys.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(keys.join(sizes, ["start", "key"]))
    few = shared.where(F.col("n") <= crowded)
    a, b = few.alias("a"), few.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    chains = F.lit(False)
    for start in range(segments):
        ring = _turned(differ, start * width)
        fits = F.col("a.start") == start
        for length in range(equal + 1, segments):
            fits &= F.bit_count(F.shiftrightunsigned(ring, 64 - length * width)) <= length * distance // segments
        chains |= fits
    pairs = (a.join(b, (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
                    & (F.col("a.node") < F.col("b.node")) & chains & (F.bit_count(differ) <= distance))
             .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))
    many = shared.where(F.col("n") > crowded).select("node", "fingerprint").distinct()
    return pairs.union(_linked_by_neighbours(many, distance))


def _linked_by_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that have a common value within half the distance of both.

    Two values differ in at most ``2 r`` bits exactly if some value is within ``r`` bits of both. An odd
    distance takes the larger half for one end of the link.
    """
    def around(radius: int) -> DataFrame:
        values = F.array(F.lit(0).cast("long"))
        for _ in range(radius):
            flips = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in (1 << i for i in range(64))))
            values = F.array_distinct(F.flatten(F.array(values, F.flatten(F.transform(
                values, lambda v: F.transform(flips, lambda f: v.bitwiseXOR(f)))))))
        return prints.select("node", F.explode(F.transform(values, lambda v: v.bitwiseXOR(F.col("fingerprint")))).alias("near"))

    low, high = around(distance // 2), around(distance - distance // 2)
    hubs = low.groupBy("near").agg(F.min("node").alias("hub"), F.count("*").alias("n"))
    if distance % 2 == 0:
        hubs = hubs.where("n > 1")
    return high.join(hubs, "near").where("node <> hub").select(F.col("hub").alias("src"), F.col("node").alias("dst"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the
    least id reachable over such links. Null and empty texts have fingerprint 0 and are linked like
    any other. Rows that repeat an id count as one document and are all returned.
    """
    prints = checkpointed(fingerprints(docs, doc_id, text, shingle))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = close_fingerprints(distinct, distance)
    repeated = prints.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    same = prints.join(repeated, "doc_id").join(distinct, "fingerprint").select(
        F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    components = connected_components(links.union(same))
    least = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(least, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
