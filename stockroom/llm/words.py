"""Splitting Arrow batches of texts into numbered words, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20

#: Lower-cases A-Z, keeps digits, a-z and every byte of a non-ASCII character, blanks the rest.
PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
#: Lower-cases A-Z only.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    starts: np.ndarray  #: where each text's words begin in ``codes``; one entry more than texts
    codes: np.ndarray  #: the number of each word
    spelled: list[bytes]  #: the distinct words by number


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``limit`` bytes of text, or a single row.

    Afterwards Arrow gives unused memory back, so a worker that waits for its next task doesn't hold it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def raw_texts(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary()).to_pylist()


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Words between ASCII white space, after mapping every byte through ``table``. Null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = memoryview(data)[ends[0] : ends[-1]].tobytes() if data else b""
    body = body.translate(table) if table else body
    clean = pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(ends - ends[0])), pa.py_buffer(body)]
    )
    pieces = pc.ascii_split_whitespace(clean)
    flat = pieces.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(
        np.concatenate([[0], np.cumsum(full)])[bounds].astype(np.int64),
        coded.indices.to_numpy(zero_copy_only=False),
        coded.dictionary.cast(pa.large_binary()).to_pylist(),
    )


def hashed(spelled: list[bytes], seed: int) -> np.ndarray:
    """A 64-bit hash of each distinct word."""
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in spelled), np.uint64, len(spelled))


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
