"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the text falls into groups
that hold the same bytes in either vocabulary. Those ends are found by galloping intersection: each end of the
shorter list is looked up in the longer one by doubling steps, then by halving. The common places cut both
lists into groups, and their distance in the longer list is the range of tokens in a group.

The first tokenizer is a byte-level BPE that splits before spaces, the second a sentence-piece BPE that puts a
space before the text. Neither joins a single space with what is before it, so words are aligned one by one, and
a Python worker remembers them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.words import slices

#: Distinct words that a Python worker remembers.
KNOWN_WORDS = 300_000
_JOINED = 64
_CALL = 128
_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"
#: Texts with spaces beside other white space or at an end, or with the sentence-piece sign for a space, are aligned as a whole.
_WHOLE = f"^ |{_SPACE} | {_SPACE}| $|▁"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"


def gallop(wanted: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of each ``wanted`` value among ``ends[first]`` to ``ends[last]``, or -1.

    Every search has a range of its own in which ``ends`` rise, up to a value of at least the wanted one.
    """
    low, high, step, left = first.copy(), first.copy(), 1, np.arange(len(wanted))
    while len(left := left[ends[high[left]] < wanted[left]]):
        low[left] = high[left] + 1
        high[left] = np.minimum(high[left] + step, last[left])
        step *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = ends[middle] < wanted[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    return np.where(ends[low] == wanted, low, -1)


class Tokens(NamedTuple):
    """The tokens of a list of texts."""

    ids: np.ndarray
    starts: np.ndarray  #: where each text's tokens begin; one entry more than texts


class Vocabulary(NamedTuple):
    """What a tokenizer's ids stand for."""

    spelled: pa.Array  #: the bytes of each id
    sizes: np.ndarray  #: their number
    opens: np.ndarray  #: whether they begin with a space


def _vocabulary(spelled: list[bytes]) -> Vocabulary:
    return Vocabulary(pa.array(spelled, pa.large_binary()), np.array([len(s) for s in spelled], np.int64),
                      np.array([s.startswith(b" ") for s in spelled]))


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Aligned(NamedTuple):
    """Alignments of a list of texts; of each, sizes and the slices of what is listed for all."""

    sizes: np.ndarray  #: tokens of both vocabularies and groups; all 0 if either tokenizer changes the text
    groups: pa.Array  #: written as ``a1,a2|b1;`` for each group
    links: np.ndarray  #: pairs of tokens that end together, numbered ``a * size of the second vocabulary + b``


class Aligner:
    """Aligns a byte-level BPE tokenizer (JSON text) with a sentence-piece model (bytes)."""

    def __init__(self, first: str, second: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = _byte_letters()
        self.a = _vocabulary([bytes(letters.get(c, 0x3F) for c in self.first.id_to_token(i) or "")
                              for i in range(self.first.get_vocab_size())])
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = _vocabulary([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                              for i, p in enumerate(pieces)])
        if len(self.a.sizes) * len(self.b.sizes) >= 1 << 31:
            raise ValueError("the vocabularies are too large to number their pairs")
        written = [f"{i}{sep}" for size, seps in ((len(self.a.sizes), ",|"), (len(self.b.sizes), ",;"))
                   for sep in seps for i in range(size)]
        self.written = pa.array(written, pa.large_string()).cast(pa.large_binary())
        self.known: dict[str, int] = {}
        self.words = Aligned(np.empty((0, 3), np.int64), pa.array([], pa.large_binary()), np.empty(0, np.int32))

    def _encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        found = []
        for encode in (lambda part: [e.ids for e in self.first.encode_batch_fast([f" {t}" for t in part], add_special_tokens=False)],
                       lambda part: self.second.encode(part, num_threads=1)):
            ids = [np.array(own, np.int64) for at in range(0, len(texts), _CALL) for own in encode(texts[at : at + _CALL])]
            found.append(Tokens(np.concatenate([*ids, np.empty(0, np.int64)]), np.cumsum([0, *map(len, ids)])))
        return found[0], found[1]

    def _encode_words(self, words: list[str]) -> tuple[Tokens, Tokens]:
        """Words are joined for fewer calls; each one's tokens begin at one that opens with a space.

        Words with a sign that a tokenizer takes for a space are encoded one by one.
        """
        joined = self._encode([" ".join(words[i : i + _JOINED]) for i in range(0, len(words), _JOINED)])
        a, b = (Tokens(t.ids, np.append(np.flatnonzero(v.opens[t.ids]), len(t.ids))) for t, v in zip(joined, (self.a, self.b)))
        return (a, b) if len(a.starts) == len(b.starts) == len(words) + 1 else self._encode(words)

    def _align(self, texts: list[str], a: Tokens, b: Tokens) -> Aligned:
        """Cut the tokens of ``texts`` into groups."""
        spaced = pa.array([f" {t}".encode() for t in texts], pa.large_binary())
        same = np.ones(len(texts), bool)
        for tokens, vocabulary in ((a, self.a), (b, self.b)):
            spelled = vocabulary.spelled.take(pa.array(tokens.ids))
            same &= pc.equal(_joined(spelled, tokens.starts), spaced).to_numpy(zero_copy_only=False)
        a, b = _only(a, same), _only(b, same)
        texts_of = [np.repeat(np.arange(len(texts)), np.diff(t.starts)) for t in (a, b)]
        # all texts stand behind each other, so that ends rise throughout
        ends = [np.cumsum(v.sizes[t.ids]) for t, v in ((a, self.a), (b, self.b))]
        fewer = np.diff(a.starts) <= np.diff(b.starts)
        places = []
        for own, other, drives in ((0, 1, fewer), (1, 0, ~fewer)):
            driving = np.flatnonzero(drives[texts_of[own]])
            text, into = texts_of[own][driving], (a, b)[other].starts
            found = gallop(ends[own][driving], ends[other], into[text], into[text + 1] - 1)
            pair = driving[found >= 0], found[found >= 0]
            places.append(pair[:: 1 if own == 0 else -1])
        at_a, at_b = (np.sort(np.concatenate([p[side] for p in places])) for side in (0, 1))
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        ends_a, ends_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
        ends_a[at_a] = ends_b[at_b] = True
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        n_a, n_b = len(self.a.sizes), len(self.b.sizes)
        order[np.arange(len(a.ids)) + np.append(0, at_b + 1)[group_a]] = a.ids + n_a * ends_a
        order[np.arange(len(b.ids)) + (at_a + 1)[group_b]] = 2 * n_a + b.ids + n_b * ends_b
        written = self.written.take(pa.array(order))
        sizes = np.stack([np.diff(a.starts), np.diff(b.starts), np.bincount(texts_of[0][at_a], minlength=len(texts))], 1)
        return Aligned(sizes, _joined(written, a.starts + b.starts), (a.ids[at_a] * n_b + b.ids[at_b]).astype(np.int32))

    def _learn(self, words: list[str]) -> np.ndarray:
        """The number of each word; new ones are aligned, many at once."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.words = {}, Aligned(*(x[:0] for x in self.words))
        new = [w for w in words if w not in self.known]
        if new:
            found = self._align(new, *self._encode_words(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.words = Aligned(np.concatenate([self.words.sizes, found.sizes]), pa.concat_arrays([self.words.groups, found.groups]),
                                 np.concatenate([self.words.links, found.links]))
        return np.array([self.known[w] for w in words], np.int64)

    def align(self, texts: pa.Array) -> Aligned:
        """Align each text; null and empty ones have no tokens."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        whole = pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)
        odd = texts.filter(pa.array(whole)).to_pylist()
        long = self._align(odd, *self._encode(odd))
        words = pc.split_pattern(texts.filter(pa.array(~whole & ~empty)), " ")
        coded = words.flatten().dictionary_encode()
        number = self._learn(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        bounds = np.cumsum(np.append(0, pc.list_value_length(words).to_numpy(zero_copy_only=False)))
        each = self.words.sizes[number]
        lost = np.append(0, np.cumsum(each[:, 0] == 0))[bounds]
        valid = np.diff(lost) == 0
        kept = np.repeat(valid, np.diff(bounds))
        number, each = number[kept], each[kept]
        bounds = np.append(0, np.cumsum(np.diff(bounds) * valid))
        totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(each, 0)])[bounds]
        joined = _joined(self.words.groups.take(pa.array(number)), bounds)
        begin = (np.cumsum(self.words.sizes[:, 2]) - self.words.sizes[:, 2])[number]
        links = self.words.links[np.arange(totals[-1, 2]) + np.repeat(begin - np.cumsum(each[:, 2]) + each[:, 2], each[:, 2])]
        # texts aligned as a whole, by words, and empty ones, back in their order
        order = np.argsort(np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole & ~empty), np.flatnonzero(empty)]))
        sizes = np.concatenate([long.sizes, np.diff(totals, axis=0), np.zeros((empty.sum(), 3), np.int64)])
        listed = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes[:, 2])), np.concatenate([long.links, links]))
        strings = pa.concat_arrays([long.groups, joined, pa.array([b""] * int(empty.sum()), pa.large_binary())])
        return Aligned(sizes[order], strings.take(pa.array(order)), listed.take(pa.array(order)))


def _joined(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The parts between one bound and the next, each stretch as one value."""
    if not len(parts):
        return pa.array([b""] * (len(bounds) - 1), pa.large_binary())
    ends = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(ends[bounds])), parts.buffers()[2]])


def _only(tokens: Tokens, texts: np.ndarray) -> Tokens:
    """``tokens`` without those of the other texts."""
    sizes = np.diff(tokens.starts)
    return Tokens(tokens.ids[np.repeat(texts, sizes)], np.append(0, np.cumsum(sizes * texts)))


_aligners: dict[tuple[str, bytes], Aligner] = {}


def _aligner(first: str, second: bytes) -> Aligner:
    """The worker's aligner; the words it has learned serve later tasks too."""
    if (first, second) not in _aligners:
        _aligners.clear()
        _aligners[first, second] = Aligner(first, second)
    return _aligners[first, second]


def align_tokens(docs: DataFrame, first_file: str, second_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's tokens in both vocabularies, cut into groups that cover the same bytes.

    ``first_file`` is the JSON definition of a byte-level BPE tokenizer, which reads the text behind a space, and
    ``second_file`` a sentence-piece model that adds this space itself. Returns ``doc_id``, the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of either side in order) and ``links``, the pairs
    of tokens that end at the same byte, each as ``a * size of the second vocabulary + b``. Null and empty texts, and
    those that a tokenizer changes, have no tokens.
    """
    context = docs.sparkSession.sparkContext
    with open(first_file, encoding="utf-8") as a, open(second_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 3 << 20):
            found = _aligner(*files.value).align(batch["text"])
            groups = pc.binary_slice(found.groups.cast(pa.binary()), 0, -1).cast(pa.string())
            yield pa.record_batch([batch["doc_id"], *map(pa.array, found.sizes.T), groups, found.links.cast(pa.list_(pa.int32()))],
                                  ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(work, _ALIGNED)


def count_links(aligned: DataFrame, second_size: int, links: str = "links") -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its ``links``.

    A pair counts as often as it is linked in all rows. ``count_sum`` adds up the counts of a row's links, and
    ``n_best`` are those whose count no other partner of the second token exceeds. ``aligned`` is read twice, so
    it should be a written table.

    The counts are sent to all tasks. There are few: of two tokens that end together, one is the end of the other,
    so there are no more pairs than letters in both vocabularies.
    """
    counts = aligned.select(F.explode(links).alias("link")).groupBy("link").agg(F.count("*").alias("n")).orderBy("link").toPandas()
    pairs, n = counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    most = np.zeros(second_size, np.int64)
    np.maximum.at(most, pairs % second_size, n)
    table = aligned.sparkSession.sparkContext.broadcast((pairs.astype(np.int32), n, n == most[pairs % second_size]))
    rest = [c for c in aligned.columns if c != links]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, best = table.value
        for batch in batches:
            found = np.searchsorted(known, batch[links].flatten().to_numpy(zero_copy_only=False))
            ends = np.cumsum(np.append(0, batch[links].value_lengths().to_numpy(zero_copy_only=False)))
            sums = [np.diff(np.append(0, np.cumsum(values[found], dtype=np.int64))[ends]) for values in (best, times)]
            yield pa.record_batch([*(batch[c] for c in rest), *map(pa.array, sums)], [*rest, "n_best", "count_sum"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != links)
    return aligned.mapInArrow(work, f"{kinds}, n_best long, count_sum long")
