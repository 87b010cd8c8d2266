"""Token files: the ids of a corpus in document order, entropy-coded for parallel reading.

A token file is a Parquet folder with one row for each segment, a run of whole documents.
A segment has its documents' ids and lengths, the frequency table that its blocks share, and
the blocks themselves (see ``rans``). ``shard`` and ``segment`` give the order of segments and
``first`` the number of ids before one in its shard, so any of them can be read alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import rans
from stockroom.llm.words import slices

END_OF_TEXT = 0
SEGMENT_TOKENS = 1 << 21
#: Distinct pieces of text whose ids a Python worker remembers.
KNOWN_PIECES = 1_000_000
_JOINED = 64
#: Texts to a call of the tokenizer, whose results take many times the memory of the ids in them.
_CALL = 128
_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"

_SEGMENTS = pa.schema([
    ("shard", pa.int64()), ("segment", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("symbols", pa.list_(pa.int64())), ("shares", pa.list_(pa.int64())), ("bits", pa.int64()),
    ("blocks", pa.list_(pa.struct([("first", pa.int64()), ("size", pa.int64()), ("states", pa.binary()),
                                   ("words", pa.binary()), ("checksum", pa.int64())]))),
])
_BLOCK = "array<struct<first: long, size: long, states: binary, words: binary, checksum: long>>"
_SEGMENT_COLUMNS = ("shard long, segment long, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                    f"symbols array<long>, shares array<long>, bits long, blocks {_BLOCK}")


class PieceTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct piece of text once.

    Such a tokenizer never joins a space that follows other text with what is before it, so a text can
    be cut before its single spaces. Texts with spaces beside other white space are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.forget()

    def forget(self) -> None:
        """Drop the pieces learned so far."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for at in range(0, len(texts), _CALL)
                for found in self.tokenizer.encode_batch_fast(texts[at : at + _CALL], add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece; new ones are encoded, many to a call."""
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        new = [p for p in pieces if p not in self.known]
        joined = [" " + " ".join(new[i : i + _JOINED]) for i in range(0, len(new), _JOINED)]
        ids = np.concatenate([*self._encode(joined), np.empty(0, np.uint32)])
        ends = np.append(np.flatnonzero(self.opens[ids])[1:], len(ids)) if new else np.empty(0, np.int64)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])
        return np.array([self.known[p] for p in pieces], np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text is empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, f"{_SPACE} | {_SPACE}| $").to_numpy(zero_copy_only=False)
        pieces = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        found = iter(self._encode(texts.filter(pa.array(whole)).to_pylist()))
        sizes = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        heads = np.cumsum(sizes) - sizes
        flat = pieces.flatten()
        starts = iter(self._encode(flat.take(pa.array(heads)).to_pylist()))
        inner = np.ones(len(flat), bool)
        inner[heads] = False
        coded = flat.filter(pa.array(inner)).dictionary_encode()
        number = self._learn(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        begin, length = self.ends[number], self.ends[number + 1] - self.ends[number]
        stops = np.cumsum(length)
        ids = self.ids[np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - length - begin, length)]
        cuts = np.concatenate([[0], stops])[np.cumsum(sizes - 1)] if len(sizes) else []
        rest = iter(np.split(ids, cuts))
        return [next(found) if w else np.concatenate([next(starts), next(rest)]) for w in whole]


_tokenizers: dict[str, PieceTokenizer] = {}


def _tokenizer(definition: str) -> PieceTokenizer:
    """The worker's tokenizer; what it has learned serves later tasks too."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = PieceTokenizer(definition)
    return _tokenizers[definition]


def _segment(shard: int, number: int, first: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(texts)
    table = rans.frequency_table(ids)
    row = dict(shard=shard, segment=number, first=first, n_tokens=len(ids), doc_ids=doc_ids,
               lengths=[len(t) for t in texts], symbols=table.symbols, shares=table.shares.astype(np.int64),
               bits=table.bits, blocks=[b._asdict() for b in rans.encode(ids, table)])
    return pa.RecordBatch.from_pylist([row], _SEGMENTS)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 end: int = END_OF_TEXT, segment_tokens: int = SEGMENT_TOKENS, remember: bool = True) -> None:
    """Write the ids of every text to a new token file at ``path``, in ascending order of id.

    Each document ends with the id ``end``; a null or empty text is that id alone. Rows with the same
    document id are all written, in order of their text. With ``remember``, a Python worker keeps the pieces
    of text it has learned for its next tasks: faster, but up to 200 MB a worker that later jobs go without.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, first = TaskContext.get().partitionId(), count(), 0
        doc_ids, texts, size = [], [], 0
        for batch in slices(batches, "text", 3 << 20):
            for one, ids in zip(batch["doc_id"].to_pylist(), _tokenizer(definition.value).encode(batch["text"])):
                doc_ids.append(one)
                texts.append(np.append(ids, np.uint32(end)))
                size += len(texts[-1])
                if size >= segment_tokens:
                    yield _segment(shard, next(number), first, doc_ids, texts)
                    first, doc_ids, texts, size = first + size, [], [], 0
        if texts:
            yield _segment(shard, next(number), first, doc_ids, texts)
        if not remember:
            _tokenizer(definition.value).forget()

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(work, _SEGMENT_COLUMNS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in a token file.

    ``start`` is the number of ids before it in the whole file; ``ids`` are little-endian unsigned 32-bit
    integers. A block whose checksum differs fails the read.
    """
    segments = spark.read.schema(_SEGMENT_COLUMNS).parquet(path)
    before, offsets = 0, []
    for shard, size in sorted(segments.groupBy("shard").agg(F.sum("n_tokens")).collect()):
        offsets.append((shard, before))
        before += size
    offset = F.broadcast(spark.createDataFrame(offsets, "shard long, before long"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch[name][at].as_py() for name in ("start", "doc_ids", "lengths", "bits", "blocks")}
                table = rans.Table(batch["symbols"][at].values.to_numpy().astype(np.uint32),
                                   batch["shares"][at].values.to_numpy().astype(np.uint64), row["bits"])
                data = rans.decode([rans.Block(**b) for b in row["blocks"]], table).astype("<u4").tobytes()
                stops = np.cumsum(row["lengths"])
                starts = stops - row["lengths"]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(stops - starts),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(starts, stops)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(offset, "shard").withColumn("start", F.col("first") + F.col("before"))
            .drop("shard", "segment", "first", "before", "n_tokens")
            .mapInArrow(work, "doc_id long, start long, n_tokens long, ids binary"))
