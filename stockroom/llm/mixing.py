"""Mixing a corpus to target weights of overlapping domains.

Documents are not in one domain or another: a classifier learned from a labelled table gives each
one a probability for every domain. Document rates are then fitted so that the expected tokens of
each domain match its target. All of it is DataFrame operations; only sums per domain, or per
token bucket and domain, reach the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.storage import checkpointed

BUCKETS = 1 << 17
#: Letters of a token that stand for it if the token itself is too rare to tell domains apart.
START = 4
#: A bucket tells domains apart if so many of a domain's documents have it, the domain has it so many times as
#: often as the labelled rows on the whole, and the log odds that its documents have it are so many standard errors
#: above those of the others. The count is fixed, so that words of a small language count too.
_TELLING_DOCUMENTS = 5
_TELLING_RATIO = 3.0
_TELLING_ERRORS = 3.0
#: Gradient steps at most, how many of them to plan together, and the miss to stop at as a part of all tokens.
_ROUNDS = 64
_KEPT = 4
_TOLERANCE = 2e-3
#: How much more of the most wanted domain to ask for than there is, so that the bound on rates keeps all of it.
_ASKED = 1.05


def _tokens(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the hash buckets ``word`` and ``start`` of each token of ``text``, split at spaces and line ends.

    ``start`` is that of the token's first letters in lower case. A text without tokens has one row with null buckets.
    """
    tokens = F.split(F.replace(F.col("text"), F.lit("\n"), F.lit(" ")), " ")
    rows = docs.select(*keep, F.explode_outer(tokens).alias("token"))
    bucket = lambda value: F.when(F.col("token") != "", F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int"))
    start = F.lower(F.substring("token", 1, START))
    return rows.select(*keep, bucket("token").alias("word"), (bucket(start) + BUCKETS).alias("start"))


class Domains(NamedTuple):
    """What tells domains apart: for each but the last, whether a document is in it rather than in a later one."""

    names: list[str]
    model: DataFrame  #: ``bucket`` and ``log_0``, ...: what a token adds to the log odds of each domain
    others: list[float]  #: the same for all tokens whose start is in no bucket of the model
    priors: list[float]  #: the log odds of a document without tokens


def _tells(docs: int, size: int, elsewhere: int, others: int) -> bool:
    """Whether ``docs`` of a domain's ``size`` documents are surely more than ``elsewhere`` of the ``others``."""
    odds = math.log((docs + 0.5) / (size - docs + 0.5)) - math.log((elsewhere + 0.5) / (others - elsewhere + 0.5))
    return docs >= _TELLING_DOCUMENTS and odds >= _TELLING_ERRORS * math.sqrt(1 / (docs + 0.5) + 1 / (elsewhere + 0.5))


def _odds(found: dict[int, list[tuple[int, int]]], sizes: list[int], at: int) -> tuple[dict[int, float], float]:
    """What buckets, and all other tokens, add to the log odds of domain ``at`` against the later ones."""
    own = {bucket: (counts[at], tuple(map(sum, zip(*counts[at + 1 :])))) for bucket, counts in found.items()}
    labels, totals = (sizes[at], sum(sizes[at + 1 :])), [sum(c[side][1] for b, c in own.items() if b < BUCKETS) for side in (0, 1)]
    rest, whole, logs = list(totals), sum(totals), {}
    for bucket, counts in own.items():
        if not (overall := sum(n for _, n in counts) / max(1, whole)):
            continue
        ratios = [(n + 0.5) / (total * overall + 0.5) for (_, n), total in zip(counts, totals)]
        if any(ratios[side] >= _TELLING_RATIO and _tells(counts[side][0], labels[side], counts[1 - side][0], labels[1 - side])
               for side in (0, 1)):
            logs[bucket] = math.log(ratios[0] / ratios[1])
            if bucket >= BUCKETS:
                rest = [left - n for left, (_, n) in zip(rest, counts)]
    others = [math.log((left + 0.5) / (total * sum(rest) / max(1, whole) + 0.5)) for left, total in zip(rest, totals)]
    return logs, others[0] - others[1]


def learn_domains(labelled: DataFrame, order: list[str] | None = None, domain: str = "domain", text: str = "text") -> Domains:
    """Learn from ``labelled``, a bounded sample. Rows without a domain or text are ignored.

    Domains are told apart one after the other in the given ``order`` (by name, if it leaves them out), so signs of
    a later one don't speak against an earlier one.
    """
    rows = labelled.select(F.col(domain).alias("domain"), F.col(text).alias("text")).dropna()
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    counts = {d: n for d, n in rows.groupBy("domain").agg(F.count("*")).collect()}
    place = {name: n for n, name in enumerate(order or [])}
    names = sorted(counts, key=lambda name: (place.get(name, len(place)), name))
    sizes = [counts[name] for name in names]
    found: dict[int, list[tuple[int, int]]] = {}
    tokens = _tokens(rows, "domain", "row").dropna().select("domain", "row", F.explode(F.array("word", "start")).alias("bucket"))
    counted = tokens.groupBy("domain", "row", "bucket").agg(F.count("*").alias("n"))
    for name, bucket, docs, n in counted.groupBy("domain", "bucket").agg(F.count("*"), F.sum("n")).collect():
        found.setdefault(bucket, [(0, 0)] * len(names))[names.index(name)] = docs, n
    models = [_odds(found, sizes, at) for at in range(len(names) - 1)]
    table = [(bucket, *(logs.get(bucket) for logs, _ in models)) for bucket in sorted({b for logs, _ in models for b in logs})]
    columns = ", ".join(["bucket int", *(f"log_{d} double" for d in range(len(models)))])
    return Domains(names, labelled.sparkSession.createDataFrame(table, columns), [other for _, other in models],
                   [math.log(sizes[at] / sum(sizes[at + 1 :])) for at in range(len(models))])


def posteriors(docs: DataFrame, domains: Domains, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, posterior)``: each document's tokens and its probability for every domain, in order.

    A token counts by itself if it tells domains apart, else by its first letters. Rows that repeat an id count as
    one document. A document without tokens has the domains' shares.
    """
    log = lambda d, other: F.when(F.col("word").isNotNull(), F.coalesce(f"log_{d}", f"start_{d}", F.lit(other)))
    words = domains.model.where(F.col("bucket") < BUCKETS).withColumnRenamed("bucket", "word")
    starts = domains.model.where(F.col("bucket") >= BUCKETS).select(
        F.col("bucket").alias("start"), *(F.col(f"log_{d}").alias(f"start_{d}") for d in range(len(domains.others))))
    logs = (_tokens(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "doc_id")
            .join(F.broadcast(words), "word", "left").join(F.broadcast(starts), "start", "left").groupBy("doc_id")
            .agg(F.count("word").alias("n_tokens"), *(F.sum(log(d, other)).alias(f"log_{d}") for d, other in enumerate(domains.others))))
    left, found = F.lit(1.0), []
    for d, prior in enumerate(domains.priors):
        odds = F.coalesce(f"log_{d}", F.lit(0.0)) + prior
        found.append(left / (1 + F.exp(-odds)))
        left = left / (1 + F.exp(odds))
    return logs.select("doc_id", "n_tokens", F.array(*found, left).alias("posterior"))


def fit_rates(members: DataFrame, targets: list[float], most: float = math.inf) -> DataFrame:
    """``members`` with the ``rate``, from 0 to ``most``, that brings each domain's expected tokens nearest to its target.

    Minimises the squared misses, each relative to the domain's weight in the corpus, by projected gradient
    steps from a rate of 1 for all documents, until all targets are met or the sums stop moving. A step needs the
    domains' token sums only.
    """
    domains = range(len(targets))
    p, n = [F.col("posterior")[d] for d in domains], F.col("n_tokens")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    overlap = members.agg(*(total(n * p[a] * p[b]) for a in domains for b in domains)).first()
    scale = [1 / math.sqrt(max(overlap[d * len(targets) + d], 1.0)) for d in domains]
    step = 1 / max(sum(overlap[a * len(targets) + b] * scale[a] * scale[b] for b in domains) or 1.0 for a in domains)
    rows, before = members.withColumn("rate", F.lit(1.0)), [math.inf] * len(targets)
    for done in range(1, _ROUNDS + 1):
        sums = rows.agg(*(total(F.col("rate") * n * p[d]) for d in domains)).first()
        misses = [s - t for s, t in zip(sums, targets)]
        moved = max(abs(now - then) for now, then in zip(sums, before))
        if max(map(abs, misses)) <= _TOLERANCE * sum(targets) or moved <= _TOLERANCE / 10 * sum(targets):
            break
        before = sums
        pull = sum((p[d] * (step * scale[d] ** 2 * misses[d]) for d in domains), F.lit(0.0))
        rows = rows.withColumn("rate", F.least(F.lit(most), F.greatest(F.lit(0.0), F.col("rate") - pull)))
        rows = checkpointed(rows) if done % _KEPT == 0 else rows
    return rows


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], doc_id: str = "doc_id", text: str = "text",
        domain: str = "domain") -> DataFrame:
    """``(doc_id, n_tokens, posterior, rate)`` of every document.

    ``weights`` are the domains' shares of the mixed corpus; a domain of ``labelled`` that it leaves out gets none.
    A ``rate`` is the chance to keep a document. The corpus is as large as the text of the domain with the largest
    weight allows, so nearly all of that is kept. Domains with less weight are recognised first, so a text of two
    domains counts as the less wanted one. ``posterior`` maps domains to probabilities. Without labelled rows every
    rate is 1.
    """
    domains = learn_domains(labelled, sorted(weights, key=weights.__getitem__), domain, text)
    if not domains.names:
        empty = F.create_map().cast("map<string,double>")
        counted = _tokens(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "doc_id")
        return counted.groupBy("doc_id").agg(F.count("word").alias("n_tokens")).select(
            "doc_id", "n_tokens", empty.alias("posterior"), F.lit(1.0).alias("rate"))
    members = checkpointed(posteriors(docs, domains, doc_id, text))
    there = list(members.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col("posterior")[d]), F.lit(0.0))
                               for d in range(len(domains.names)))).first())
    wanted = [weights.get(name, 0.0) for name in domains.names]
    heaviest = max(range(len(wanted)), key=wanted.__getitem__)
    total = there[heaviest] / wanted[heaviest] if wanted[heaviest] else 0.0
    names = F.array(*map(F.lit, domains.names))
    targets = [w * total * (_ASKED if d == heaviest else 1) for d, w in enumerate(wanted)]
    return fit_rates(members, targets, most=1.0).select(
        "doc_id", "n_tokens", F.map_from_arrays(names, "posterior").alias("posterior"), "rate")
