"""Token files: exact round trips and damage."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockroom.llm import rans, token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_coding_round_trip():
    rng = np.random.default_rng(0)
    for size in (1, 5, 257, 70_000, 300_000):
        ids = (rng.zipf(1.3, size) % 50_000).astype(np.uint32)
        table = rans.frequency_table(ids)
        blocks = rans.encode(ids, table)
        assert (rans.decode(blocks, table) == ids).all()
        last = blocks[-1]
        assert (rans.decode([last], table) == ids[last.first :]).all()
    damaged = last._replace(words=last.words[:-4] + b"\0\1\2\3")
    with pytest.raises(ValueError):
        rans.decode([damaged], table)


def test_pieces_encode_like_whole_texts(tokenizer_file):
    plain = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(4)
    parts = [*"ab é \n \t  \x1c\x85 'll, 12 .! 　 x\x0b<|endoftext|>  ", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    texts += [" ".join(rng.choice(texts[:500]) for _ in range(4)) for _ in range(2000)]
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = token_files.PieceTokenizer(file.read())
    for part in (texts[:3000], texts[3000:]):
        expected = [e.ids for e in plain.encode_batch(part, add_special_tokens=False)]
        assert [ids.tolist() for ids in pieces.encode(pa.array(part))] == expected
    end = plain.token_to_id("<|endoftext|>")
    assert pieces.encode(pa.array(["end of page <|endoftext|> next"]))[0].tolist().count(end) == 1


@pytest.mark.parametrize("segment_tokens", [1 << 21, 500])
def test_files_hold_every_document_in_order(spark, scratch, odd_docs, odd_texts, tokenizer_file, segment_tokens):
    path = f"{scratch}/tokens-{segment_tokens}"
    token_files.write_tokens(odd_docs, path, tokenizer_file, segment_tokens=segment_tokens)
    plain, start = Tokenizer.from_file(tokenizer_file), 0
    for row in token_files.read_tokens(spark, path).orderBy("doc_id").collect():
        ids = [*plain.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_empty_table(spark, scratch, no_docs, tokenizer_file):
    token_files.write_tokens(no_docs, f"{scratch}/no-tokens", tokenizer_file)
    assert token_files.read_tokens(spark, f"{scratch}/no-tokens").count() == 0
