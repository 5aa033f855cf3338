"""Piece tokens against the sentencepiece library, and token alignment against a search of all ends."""

from __future__ import annotations

import hashlib
import os
import random
import subprocess
import sys
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm import alignment, pieces

DICE = random.Random(5)
# Made-up texts: signs that either tokenizer treats in its own way, in random order.
SIGNS = "aabdeinorst  ▁\n\t\r\x1c\0　 ,.!'1é日🙂"
ODD = ["", " ", "  two  spaces ", "\n\n x\n", "▁", "a▁b", "<s>", "<|endoftext|> x", "<0x41>", "don't 'll", "!\x1c b", "aaaaaaaaaaaaaaaa" * 40, " " * 99]
TEXTS = ODD + ["".join(DICE.choices(SIGNS, k=DICE.randint(1, 30))) for _ in range(1500)] + ["the unrelated words of this text are long " * 120]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.piece_model())


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "x", 1, t) for i, t in enumerate([*TEXTS, None, TEXTS[2], TEXTS[2]])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_a int, links string").repartition(3)


def expected_alignment(text, a, b):
    """Groups and links by comparing every end of one tokenizer with every end of the other."""
    if not text:
        return 0, 0, "", []
    left, right = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    names = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in right]
    if b"".join(names) != (" " + text).encode():
        return 0, 0, "", []
    ends = list(accumulate(map(len, left.tokens))), list(accumulate(map(len, names)))
    groups, links, start = [], [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        covered = [[i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip((left.ids, right), ends)]
        groups.append("|".join(",".join(map(str, ids)) for ids in covered))
        links.append((covered[0][-1], covered[1][-1]))
        start = end
    return len(left.ids), len(right), ";".join(groups), links


def test_pieces_equal_the_library(texts, library):
    found = texts.select("text", pieces.encoded(pieces.piece_model(), "text").alias("tokens")).collect()
    assert len(found) == len(TEXTS) + 3
    for r in found:
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.tokens.ids, "<u4").tolist() == ids
        assert r.tokens.text == library.decode(ids)


def test_ids_decode_as_in_the_library(spark, library):
    rows = [[DICE.choice([DICE.randrange(3, 259), DICE.randrange(3, 32000)]) for _ in range(DICE.randint(0, 6))] for _ in range(500)]
    ids = spark.createDataFrame([(i, bytearray(pieces.packed(r))) for i, r in enumerate(rows)] + [(-1, None)], "row long, ids binary")
    found = {r.row: r.text for r in ids.select("row", pieces.decoded(pieces.piece_model(), "ids").alias("text")).collect()}
    assert found == {-1: ""} | {i: library.decode(r) for i, r in enumerate(rows)}


def test_shared_ends():
    for _ in range(300):
        a, b = (sorted(DICE.sample(range(200), DICE.randint(0, 120))) for _ in range(2))
        assert alignment.shared_ends(a, b) == [(a.index(x), b.index(x)) for x in sorted(set(a) & set(b))]


def test_alignment_equals_a_full_search(texts, library):
    other = Tokenizer.from_str(alignment.byte_tokenizer())
    other.encode_special_tokens = True
    rows = {r.doc_id: r.text for r in texts.collect()}
    found = alignment.align(texts, alignment.byte_tokenizer(), pieces.piece_model()).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_a, r.n_b, r.groups, list(zip(r.last_a, r.last_b))) == expected_alignment(rows[r.doc_id], other, library)


def test_whole_queries(texts, library, tmp_path):
    spark, rows = texts.sparkSession, {r.doc_id: r.text for r in texts.collect()}
    texts.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    for r in pieces.document_tokens(spark, str(tmp_path)).collect():
        ids = library.encode(rows[r.doc_id] or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]
    other = Tokenizer.from_str(alignment.byte_tokenizer())
    other.encode_special_tokens = True
    expected = {i: expected_alignment(text, other, library) for i, text in rows.items()}
    counts: dict = {}
    for *_, links in expected.values():
        for link in links:
            counts[link] = counts.get(link, 0) + 1
    most: dict = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    found = alignment.document_alignment(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        n_a, n_b, groups, links = expected[r.doc_id]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, len(links), len(links), digest)
        assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert pieces.document_tokens(spark, str(tmp_path)).count() == 0
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0


def test_alignment_starts_no_threads_of_its_own():
    # A fresh process, as threads last once any tokenizer started them.
    code = """
import os
from tickflow.llm import alignment, pieces
aligner = alignment.Aligner(alignment.byte_tokenizer(), pieces.piece_model())
before = len(os.listdir("/proc/self/task"))
found = aligner([f"word{i} of many" for i in range(1000)])
print(len(found), len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout.split() == ["1000", "0"]
