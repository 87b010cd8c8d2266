"""Selecting documents like a target set by importance resampling.

Two generative models of hashed word n-grams, one of the target texts and one of all texts, give
each n-gram a log ratio of how much likelier it is in a target text. The sum over a document's
n-grams is its log weight: how much likelier the target model is to write it. Adding Gumbel noise
and taking the largest results draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.storage import checkpointed
from stockroom.llm.words import hashed, split_words, slices

BUCKETS = 1 << 14
_DIGIT = 12


def _buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each text's words and word pairs, and where each text's buckets begin.

    Every word gives two buckets: its own, and that of the pair it ends (for a text's first word, with nothing).
    """
    split = split_words(texts)
    words = hashed(split.spelled, 0)[split.codes]
    before = np.roll(words, 1)
    before[split.starts[:-1][np.diff(split.starts) > 0]] = 0
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) + words) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)
    both = np.stack([words % np.uint64(buckets), pairs % np.uint64(buckets)], 1).astype(np.int64)
    return both.reshape(-1), split.starts * 2


def ngram_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(_buckets(batch["text"], buckets)[0], minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def importance(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
               buckets: int = BUCKETS, seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, draw, place)`` of every row.

    ``draw`` is the log weight plus Gumbel noise that depends on the id and ``seed`` only, and ``place`` a long
    that sorts like it. A null or empty text has weight 1.
    """
    model = lambda counts: np.log(counts + 1.0) - np.log(counts.sum() + buckets)
    ratio = model(ngram_counts(target, text, buckets)) - model(ngram_counts(docs, text, buckets))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, starts = _buckets(batch["text"], buckets)
            weight = np.diff(np.concatenate([[0], np.cumsum(ratio[found])])[starts])
            draw = weight - np.log(-np.log(batch["even"].to_numpy()))
            bits = draw.view(np.int64)
            place = np.where(bits < 0, bits ^ np.int64((1 << 63) - 1), bits)
            yield pa.record_batch([batch["doc_id"], *map(pa.array, (weight, draw, place))],
                                  ["doc_id", "log_weight", "draw", "place"])

    even = (F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), even.alias("even"))
    schema = rows.select("doc_id").schema.add("log_weight", "double").add("draw", "double").add("place", "long")
    return rows.mapInArrow(work, schema)


def largest(rows: DataFrame, column: str, count: int) -> int:
    """The value of a long column that exactly ``count`` rows reach, or more if rows tie there.

    Finds it digit by digit from counts, so no task sorts or holds the rows.
    """
    value, left, shift = 0, count, 64
    order = F.col(column).bitwiseXOR(F.lit(-(1 << 63)))
    while shift:
        width = min(_DIGIT, shift)
        same = order.isNotNull() if shift == 64 else F.shiftrightunsigned(order, shift) == value
        shift -= width
        digit = F.shiftrightunsigned(order, shift).bitwiseAND(F.lit((1 << width) - 1))
        counts = rows.where(same).groupBy(digit.alias("digit")).agg(F.count("*").alias("n")).collect()
        for digit, n in sorted(counts, reverse=True):
            if n >= left:
                break
            left -= n
        value = value << width | digit
    return value - (1 << 63)


def resample(docs: DataFrame, target: DataFrame, share: float, doc_id: str = "doc_id", text: str = "text",
             seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, draw, selected)`` of every row; ``share`` of the rows are selected.

    Rows that tie at the last place are all selected, as are repeats of a row. Without target texts all
    weights are about equal.
    """
    drawn = checkpointed(importance(docs, target, doc_id, text, seed=seed))
    count = round(share * drawn.count())
    last = largest(drawn, "place", count) if count else None
    return drawn.select("doc_id", "log_weight", "draw",
                        (F.col("place") >= last if count else F.lit(False)).alias("selected"))
