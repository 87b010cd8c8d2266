"""Range asymmetric numeral system coding of token ids, many lanes at a time.

The ids of a segment are cut into blocks of equal length, and each block over interleaved
lanes. All lanes of all blocks share one static frequency table and step together, but a
block can be decoded alone: it keeps the states its lanes start from and its own checksum.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 256
BLOCK_TOKENS = 1 << 16
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Table(NamedTuple):
    """Symbols and their shares of ``1 << bits``."""

    symbols: np.ndarray
    shares: np.ndarray
    bits: int


class Block(NamedTuple):
    """An independently decodable part of a segment."""

    first: int  #: position of its first id in the segment
    size: int  #: ids it holds
    states: bytes  #: state of each lane before its first id
    words: bytes  #: 32-bit words the lanes read, in the order they need them
    checksum: int  #: CRC-32 of its ids as little-endian 32-bit integers


def frequency_table(ids: np.ndarray) -> Table:
    """The table of the ids in ``ids``, which must not be empty."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    bits = max(16, len(symbols).bit_length() + 2)
    shares = 1 + counts * ((1 << bits) - len(symbols)) // counts.sum()
    shares[np.argmax(shares)] += (1 << bits) - shares.sum()
    return Table(symbols.astype(np.uint32), shares.astype(np.uint64), bits)


def encode(ids: np.ndarray, table: Table) -> list[Block]:
    """Blocks that hold ``ids``, all of which are in the table."""
    blocks = -(-len(ids) // BLOCK_TOKENS)
    steps = -(-len(ids) // (blocks * LANES))
    places = np.full(blocks * steps * LANES, np.argmax(table.shares))
    place_of = np.zeros(int(table.symbols[-1]) + 1, np.int64)
    place_of[table.symbols] = np.arange(len(table.symbols))
    places[: len(ids)] = place_of[ids]
    places = places.reshape(blocks, steps, LANES)
    before = np.cumsum(table.shares) - table.shares
    bits, shift = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full((blocks, LANES), _LOW)
    words = np.empty((blocks, steps, LANES), np.uint32)
    written = np.empty((blocks, steps, LANES), bool)
    for step in reversed(range(steps)):
        place = places[:, step]
        share = table.shares[place]
        full = state >= share << shift
        written[:, step], words[:, step] = full, state.astype(np.uint32)
        state = np.where(full, state >> _WORD, state)
        whole = state // share
        state = (whole << bits) + state - whole * share + before[place]
    span = steps * LANES
    return [
        Block(b * span, len(own), state[b].astype("<u8").tobytes(), words[b][written[b]].astype("<u4").tobytes(),
              zlib.crc32(own.astype("<u4").tobytes()))
        for b in range(blocks) if len(own := ids[b * span : (b + 1) * span])
    ]


def decode(blocks: list[Block], table: Table) -> np.ndarray:
    """The ids of some blocks of one segment, in order. Raises ``ValueError`` if a checksum differs."""
    if not blocks:
        return np.empty(0, np.uint32)
    before = np.cumsum(table.shares) - table.shares
    slots = np.repeat(np.arange(len(table.shares), dtype=np.int32), table.shares.astype(np.int64))
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    state = np.stack([np.frombuffer(b.states, "<u8") for b in blocks])
    words = np.concatenate([np.frombuffer(b.words, "<u4") for b in blocks] + [np.zeros(1, "<u4")]).astype(np.uint64)
    at = np.cumsum([0, *(len(b.words) // 4 for b in blocks[:-1])])
    steps = -(-max(b.size for b in blocks) // LANES)
    places = np.empty((len(blocks), steps, LANES), np.int32)
    for step in range(steps):
        slot = state & mask
        place = slots[slot.astype(np.int64)]
        places[:, step] = place
        state = table.shares[place] * (state >> bits) + slot - before[place]
        low = state < _LOW
        read = at[:, None] + np.cumsum(low, 1)
        state = np.where(low, state << _WORD | words[np.minimum(read - 1, len(words) - 1)], state)
        at = read[:, -1]
    ids = table.symbols[places].reshape(len(blocks), -1)
    parts = [own[: b.size] for own, b in zip(ids, blocks)]
    for own, block in zip(parts, blocks):
        if zlib.crc32(own.astype("<u4").tobytes()) != block.checksum:
            raise ValueError(f"block at id {block.first} is damaged")
    return np.concatenate(parts)
