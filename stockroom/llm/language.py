"""Language identification by rank-order profiles of character n-grams.

A profile is a list of the most frequent 1- to 3-grams, most frequent first. A text
gets the language whose profile has its n-grams least out of place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.words import raw_texts, slices

UNDETERMINED = "und"
PROFILE_SIZE = 300
#: Documents per language that a profile is learned from, at most about this many.
SAMPLE_PER_LANGUAGE = 4000
#: Above every letter's code point; three letters pack into one 64-bit key.
_LETTERS = 1 << 20


class Profiles(NamedTuple):
    """Language profiles: ``ranks[i, j]`` is the rank of n-gram ``grams[i]`` in ``languages[j]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text's letters and their counts.

    Everything that is not a letter separates words and counts as one space.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds, index = np.unique(points, return_inverse=True)
    letters = np.array([chr(k).isalpha() for k in kinds], bool)
    points = np.where(letters, kinds, 0)[index].astype(np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    pairs = points[:-1] * _LETTERS + points[1:]
    triples = pairs[:-1] * _LETTERS + points[2:]
    triples = triples[points[1:-1] != 0]
    return np.unique(np.concatenate([points[points != 0], pairs, triples]), return_counts=True)


def _top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties by n-gram."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        kept = counts >= least
        grams, counts = grams[kept], counts[kept]
    return grams[np.lexsort((grams, -counts))][:size]


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE,
    sample: int = SAMPLE_PER_LANGUAGE,
) -> Profiles:
    """Profiles of every language in ``labelled``.

    A language with more than ``sample`` rows is learned from about that many, chosen by a
    hash of the text, so the same rows are chosen whatever the partitioning. Rows with a
    null text or language are ignored. The profile tables hold ``size`` rows a language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    chosen = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            by_lang: dict[str, list[str]] = {}
            for name, body in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang.setdefault(name, []).append(body)
            for name, bodies in by_lang.items():
                grams, counts = _grams("\n".join(bodies))
                yield pa.record_batch([pa.array([name] * len(grams)), pa.array(grams), pa.array(counts)],
                                      ["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    packed = F.struct((-F.col("n")).alias("n"), "gram")
    top = counted.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(packed)), 1, size)["gram"].alias("grams"))
    found = {r["lang"]: np.array(r["grams"], np.int64) for r in top.collect()}
    languages = sorted(found)
    grams = np.unique(np.concatenate([*found.values(), np.empty(0, np.int64)]))
    ranks = np.full((len(grams), len(languages)), -1, np.int32)
    for j, name in enumerate(languages):
        ranks[np.searchsorted(grams, found[name]), j] = np.arange(len(found[name]))
    return Profiles(languages, grams, ranks)


def predict(text: str, profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The language of ``text`` and a score: 1 for a profile in the same order, 0 for no common n-gram."""
    grams, counts = _grams(text)
    top = _top(grams, counts, size)
    if not profiles.languages or not len(top):
        return UNDETERMINED, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    known = profiles.grams[at] == top
    ranks = np.where(known[:, None], profiles.ranks[at], -1)
    apart = np.where(ranks >= 0, np.abs(ranks - np.arange(len(top))[:, None]), size).sum(0)
    best = int(np.argmin(apart))
    return profiles.languages[best], float(1 - apart[best] / (size * len(top)))


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text", keep: list[str] | None = None,
                      into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep`` (all by default) of every row, with its language and score.

    A text that is null or has no letter gets ``und`` and score 0, as does every text when no
    profile was learned. Ties go to the language that sorts first. ``into`` names the two new
    columns; kept columns of the same names are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in into]
    rows = docs.select(*keep, F.col(text).alias(into[0]))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, into[0]):
            found = [predict(t.decode("utf-8", "replace"), profiles) for t in raw_texts(batch[into[0]])]
            yield pa.record_batch(
                [*(batch[c] for c in keep), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*keep, *into])

    schema = rows.select(*keep).schema.add(into[0], "string").add(into[1], "double")
    return rows.mapInArrow(work, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents kept out of learning, by checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2
