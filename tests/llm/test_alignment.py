"""Token alignments against a plain walk over every text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockroom.llm import alignment, jobs


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts: list[str | None], files: list[str]) -> list[list[tuple[list[int], list[int]]]]:
    """The groups of each text, as lists of ids on both sides."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    found = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in (second.encode(text) if text else []) for p in [second.id_to_piece(i)]]
        if {b"".join(s for _, s in side) for side in (a, b)} != {f" {text}".encode()}:
            found.append([])
            continue
        ends = [set(np.cumsum([len(s) for _, s in side])) for side in (a, b)]
        groups, common = [([], [])], ends[0] & ends[1]
        for end in sorted(common):
            for side, tokens in enumerate((a, b)):
                while tokens and end > 0 and sum(len(s) for _, s in tokens) > len(f" {text}".encode()) - end:
                    groups[-1][side].append(tokens.pop(0)[0])
            groups.append(([], []))
        found.append(groups[:-1])
    return found


def written(groups: list) -> str:
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.fixture(scope="module")
def texts(odd_texts):
    more = ["<|endoftext|> <s> </s>", " leading", "trailing ", "two  spaces", "tab\t x", "a\n b \nc", "▁ block", "x▁y z", "　wide  z",
            "🙂🙃 naïve", "ab\x00cd", "don't they've 12345", "\n", " ", "<0x41> A"]
    return [t if t is None else t[:3000] for t in odd_texts] + more


def test_groups_and_counts(spark, scratch, files, texts):
    expected = plain(texts, files)
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, links string, n int")
    path = f"{scratch}/aligned"
    alignment.align_tokens(rows.repartition(3), *files).write.parquet(path)
    aligned = spark.read.parquet(path)
    assert {r.doc_id: (r.groups, r.n_groups) for r in aligned.collect()} == {i: (written(g), len(g)) for i, g in enumerate(expected)}
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row in alignment.count_links(aligned, 32_000).collect():
        own = [(a[-1], b[-1]) for a, b in expected[row.doc_id]]
        assert row.n_a == sum(len(a) for a, _ in expected[row.doc_id]) and row.n_b == sum(len(b) for _, b in expected[row.doc_id])
        assert row.count_sum == sum(counts[p] for p in own)
        assert row.n_best == sum(counts[p] == best[p[1]] for p in own)


def test_digests_of_documents(spark, scratch, files, texts):
    folder = f"{scratch}/aligned-documents"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.n_links, r.groups_sha256) for r in jobs.aligned_documents(spark, folder).collect()}
    assert found == {i: (len(g), hashlib.sha256(written(g).encode()).hexdigest() if g else "") for i, g in enumerate(plain(texts, files))}


def test_gallop():
    rng = random.Random(4)
    lists = [sorted(rng.sample(range(200), rng.randint(1, 60))) for _ in range(40)]
    starts = np.cumsum([0, *map(len, lists)])
    searches = [(n, v) for n, own in enumerate(lists) for v in range(own[-1] + 1)]
    at, wanted = (np.array(x) for x in zip(*searches))
    found = alignment.gallop(wanted, np.concatenate(lists), starts[at], starts[at + 1] - 1)
    assert found.tolist() == [starts[n] + lists[n].index(v) if v in lists[n] else -1 for n, v in searches]


def test_empty_table(no_docs, files):
    aligned = alignment.align_tokens(no_docs, *files)
    assert aligned.count() == 0 and alignment.count_links(aligned, 32_000).count() == 0
