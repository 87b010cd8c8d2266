"""Removing passages that repeat earlier text, by seed and extend.

Every window of ``WINDOW`` words has one seed, its phrase of ``SEED`` words with the least hash, so
equal windows have equal seeds wherever they stand. Windows that follow each other mostly share a
seed; such a run of windows is an extended seed, and only a row for each run is shuffled.

1. Runs are joined on their seeds. A seed that occurs once has no repeats.
2. Runs with the same seed that extend over the same words are compared as a whole: all but the
   first are repeats.
3. Where the words differ on either side, the first run of each kind is split into its windows, which
   are compared one by one.

Repeated windows that overlap merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.storage import checkpointed
from stockroom.llm.words import hashed, raw_texts, slices, split_words

WINDOW = 20
SEED = 6

_BASE = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


class PhraseHashes:
    """Hashes of any phrase of a sequence of words, from running sums."""

    def __init__(self, words: np.ndarray, base: np.uint64) -> None:
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), base)]), dtype=np.uint64)
        self.back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), inverse)]), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64)])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        value = (self.sums[stops] - self.sums[starts]) * self.back[starts]
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(29)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the leftmost least value in every stretch of ``width`` values."""
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        size += step
    return places


def runs(texts: pa.Array, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that share a seed: text, first window, number of windows, seed and phrase hashes."""
    split = split_words(texts)
    words = hashed(split.spelled, 1)[split.codes]
    if len(words) < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = PhraseHashes(words, _BASE)
    at = np.arange(len(words) - seed + 1)
    seeds = hashes(at, at + seed)
    least = _least(seeds, window - seed + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(split.starts))
    whole = np.flatnonzero(text[: len(least)] == text[window - 1 :])
    least = least[whole]
    new = np.concatenate([[True], (np.diff(least) != 0) | (np.diff(whole) != 1)])[: len(whole)]
    first = whole[new]
    count = np.diff(np.append(np.flatnonzero(new), len(whole)))
    phrase = PhraseHashes(words, _OTHER)(first, first + count - 1 + window)
    return (text[first], first - split.starts[text[first]], count, seeds[least[new]].view(np.int64),
            phrase.view(np.int64))


def _runs_of(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """``(seed, phrase, doc_id, run)`` for every run of ``docs``; ``run`` holds its first window and their number."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, first, count, seeds, phrases = runs(batch["text"], window, seed)
            yield pa.record_batch([pa.array(seeds), pa.array(phrases), batch["doc_id"].take(pa.array(text)),
                                   pa.array(first * 256 + count)], ["seed", "phrase", "doc_id", "run"])

    return docs.mapInArrow(work, "seed long, phrase long, doc_id long, run long")


def _seeds_of(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """``(seed, n)``: how often each seed occurs, counted by slices of ``docs``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            seeds, counts = np.unique(runs(batch["text"], window, seed)[3], return_counts=True)
            yield pa.record_batch([pa.array(seeds), pa.array(counts)], ["seed", "n"])

    return docs.select("text").mapInArrow(work, "seed long, n long")


def _windows_of(docs: DataFrame, window: int) -> DataFrame:
    """``(a, b, doc_id, run)``: two hashes of each window in the runs that the column ``runs`` lists."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(batch["runs"].is_valid())
            split = split_words(batch["text"])
            words = hashed(split.spelled, 1)[split.codes]
            listed = batch["runs"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths().to_numpy(zero_copy_only=False))
            count = listed % 256
            own = np.repeat(np.cumsum(count) - count, count)
            first = np.repeat(listed // 256, count) + np.arange(count.sum()) - own
            text = np.repeat(text, count)
            at = first + split.starts[text]
            a, b = (PhraseHashes(words, base)(at, at + window).view(np.int64) for base in (_BASE, _OTHER))
            yield pa.record_batch([pa.array(a), pa.array(b), batch["doc_id"].take(pa.array(text)),
                                   pa.array(first * 256 + 1)], ["a", "b", "doc_id", "run"])

    return docs.mapInArrow(work, "a long, b long, doc_id long, run long")


def _place() -> Column:
    return F.struct("doc_id", F.shiftright("run", 8).alias("first"))


def _firsts(rows: DataFrame, *key: str) -> DataFrame:
    """The place of the first row of each key that has several."""
    return rows.groupBy(*key).agg(F.min(_place()).alias("place"), F.count("*").alias("n")).where("n > 1")


def _later(rows: DataFrame, firsts: DataFrame, *key: str) -> DataFrame:
    """``(doc_id, run)`` of the rows that have an earlier row with the same key."""
    return rows.join(firsts, [*key]).where(_place() > F.col("place")).select("doc_id", "run")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   seed: int = SEED) -> DataFrame:
    """Every row's text without the passages that repeat earlier text.

    A word goes if some ``window`` words around it also start earlier: in a document with a smaller id, or
    before in the same one. What counts is the input, not what is left of it. Words are what stands between
    ASCII white space. Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (``[start, stop)`` ranges of
    removed words) and ``text``, the other words joined by single spaces. Null texts have no words. Rows that
    repeat an id are one document, in which windows at the same place are not earlier than each other.
    ``window`` may be up to 255 words.

    Counts by key are written before they are joined to the rows, so that Spark can split a join partition
    with a phrase that very many documents share.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counted = _seeds_of(texts, window, seed).groupBy("seed").agg(F.sum("n").alias("n"))
    shared = checkpointed(counted.where("n > 1").select("seed"))
    repeated = checkpointed(_runs_of(texts, window, seed).join(shared, "seed", "left_semi"))
    kinds = checkpointed(repeated.groupBy("seed", "phrase").agg(
        F.min(F.struct("doc_id", "run")).alias("first"), F.count("*").alias("n")))
    several = kinds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    differing = (kinds.join(several, "seed", "left_semi").select("first.*").groupBy("doc_id")
                 .agg(F.collect_set("run").alias("runs")))
    windows = _windows_of(texts.join(differing, "doc_id", "left"), window)
    firsts = kinds.where("n > 1").select("seed", "phrase", F.struct(
        "first.doc_id", F.shiftright("first.run", 8).alias("first")).alias("place"))
    later = _later(repeated, firsts, "seed", "phrase")
    spans = later.union(_later(windows, _firsts(windows, "a", "b"), "a", "b")).groupBy("doc_id").agg(
        F.collect_set("run").alias("runs"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, stop: long>>, text string")


def _cut(window: int):
    """Drop the words covered by each text's repeated runs."""
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for body, listed in zip(raw_texts(batch["text"]), batch["runs"].to_pylist()):
                words, merged, kept, after = body.split(), [], [], 0
                for run in sorted(listed or ()):
                    start, stop = run // 256, run // 256 + run % 256 - 1 + window
                    if merged and start <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(stop, merged[-1]["stop"])
                    else:
                        merged.append({"start": start, "stop": stop})
                for own in merged:
                    kept += words[after : own["start"]]
                    after = own["stop"]
                kept += words[after:]
                rows.append((len(words), len(words) - len(kept), merged, b" ".join(kept).decode()))
            kinds = [pa.int64(), pa.int64(), pa.list_(span), pa.string()]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows), kinds)],
                                  ["doc_id", "n_words", "n_removed", "repeats", "text"])

    return work
