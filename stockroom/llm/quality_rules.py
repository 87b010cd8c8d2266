"""Quality rules as a ledger: every rule is evaluated once, policies decide later.

``measure`` reads the texts once and keeps plain counts. ``record_failures`` turns them into one
bit per rule. Which failures reject a document is a matter of the policy applied to those bits,
so a new policy or an ablation never reads a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.words import raw_texts, slices

#: What fails a document, by rule; a rule's bit is its place in this list. Only append to it.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 and not word_chars between 2 * n_words and 15 * n_words",
    "capitals": "n_letters >= 20 and 2 * n_capitals > n_letters",
    "exclamations": "4 * n_exclamations > n_words",
}
#: The rules that each version of the policy rejects for.
POLICIES = {
    "2024-base": ("too_few_words", "repeated_windows"),
    "2025-web": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters",
            "n_capitals", "n_exclamations")

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"
_CAPITALS = bytes(range(0x41, 0x5B))
_SMALL = bytes(range(0x61, 0x7B))


def measures(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    counts, repeated, marked = Counter(windows), 0, 0
    if len(counts) < len(windows):
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, marked)
                marked = at + 3
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    small = len(text) - len(text.translate(None, _SMALL))
    chars = len(text.decode("utf-8", "replace")) - sum(map(text.count, _BLANKS))
    return (len(words), chars, sum(map(text.count, _SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated,
            capitals + small, capitals, text.count(b"!"))


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``MEASURES`` of every row. A null text counts as empty."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [measures(t) for t in raw_texts(batch["text"])]
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*found))],
                                  ["doc_id", *MEASURES])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = rows.select("doc_id").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return rows.mapInArrow(work, schema)


def record_failures(measured: DataFrame) -> DataFrame:
    """Add ``failures``: the bits of the rules that each row fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits, F.lit(0)).cast("long"))


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rejected(policy: str) -> Column:
    """Whether a policy rejects a row of the ledger."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that would be kept without it.

    Returns ``(rule, n_failed, n_only)``. Rows are first counted by their failure bits.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << b).cast("long").alias("bit"))
                      for b, r in enumerate(RULES) if mask >> b & 1))
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    return (patterns.select("failures", "n", F.inline(rules)).groupBy("rule")
            .agg(count(F.col("failures").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
                 count(F.col("failures") == F.col("bit")).alias("n_only")))
