"""Packing and token files against the tokenizer itself."""

from __future__ import annotations

import io
import itertools
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parkcast.llm import packing, queries, token_files, tokens
from parkcast.llm.tokens import TextEncoder, tokenizer_file
from parkcast.session import work_path
from tests.conftest import SF001
from tests.llm.samples import ODD, frame


@pytest.fixture(scope="module")
def expected(spark):
    """The ids of every document, encoded as a whole, in order."""
    rows = queries.table(spark, SF001, "documents").orderBy("doc_id").collect()
    found = Tokenizer.from_str(tokenizer_file()).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    return {r.doc_id: np.array([*e.ids, 1], "<u4") for r, e in zip(rows, found)}


def test_encoder_equals_tokenizer():
    texts = ["", " ", "It's   it's\n\n\tIT'S", "a\u00a0b\u2003c\x1cd", "<|endoftext|> x<|startoftext|>y", "e\u0301 \u0301", "ΟΔΟΣ Σ", "İ \U0001f600!", "z" * 300, "Its' it's. 'TIS!! x.'s' A1%% ...  <|endoftext|>. B<|STARTOFTEXT|>"]
    whole = Tokenizer.from_str(tokenizer_file())
    coder = TextEncoder(tokenizer_file())
    for _ in range(2):
        for text, ids in zip(texts, coder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_encoder_joins_and_cuts_as_the_tokenizer_does(monkeypatch):
    """Every short text over a few awkward characters, looked up among others, and a long one in parts."""
    parts = ["a", "B", "'", "s", "re", ".", ",'", "1", "\u00e9", "\u00c9", "\u2026", "\u0301", " ", "\n", "\t", "-", "<", "\u03a3", "\u00b2"]
    texts = ["".join(p) for n in (1, 2, 3) for p in itertools.product(parts, repeat=n)]
    whole = Tokenizer.from_str(tokenizer_file())
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in TextEncoder(tokenizer_file()).encode(texts)] == expected
    monkeypatch.setattr(tokens, "PART", 400)
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    long = " ".join(f"word{i} Stra\u00dfe, don't" for i in range(300)) + "x" * 900
    coder = TextEncoder(tokenizer_file())
    for _ in range(2):
        assert np.frombuffer(coder.encode([long])[0], "<u4").tolist() == whole.encode(long, add_special_tokens=False).ids


def check_sequences(rows, limits):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        at = 0
        for r in pieces:
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= limits.tokens and len(pieces) <= limits.segments and sum(r.loss_tokens for r in pieces) <= limits.loss_tokens
        padding += 0 if at & (at - 1) == 0 else limits.tokens - at
    return padding


def test_packing_holds_every_id_once(spark, expected):
    rows = queries.pack_sequences(spark, SF001).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        assert r.ids_crc32 == zlib.crc32(expected[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.doc_tokens == len(expected[r.doc_id])
    assert pieces.keys() == expected.keys()
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert sum(r.length for r in own) == len(expected[doc_id])
    assert check_sequences(rows, packing.Limits()) == 0


def test_packing_keeps_all_three_limits(spark):
    rows = [(i, "ask " * (i % 40 + 1), "answer " * (i * 7 % 90 + 1)) for i in range(600)]  # made-up instruction data
    docs = spark.createDataFrame([(i, a + b, len(a)) for i, a, b in rows], "doc_id long, text string, prompt_chars int")
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=150)
    packed = packing.pack_documents(docs.coalesce(1), tokenizer_file(), limits=limits, prompt="prompt_chars").collect()
    padding = check_sequences(packed, limits)
    total = sum(r.length for r in packed)
    assert total == sum(i % 40 + 1 + i * 7 % 90 + 1 + 1 for i, *_ in rows)
    assert sum(r.loss_tokens for r in packed) == sum(i * 7 % 90 + 2 for i, *_ in rows)
    assert padding < 0.35 * total  # the loss limit binds, not the tokens


def test_short_examples_leave_no_gaps():
    packer, rng = packing.Packer(packing.Limits()), np.random.default_rng(2)
    lengths = [15] * 50_000 + rng.integers(1, 40, 10_000).tolist()
    begin = time.process_time()
    sequences = [s for i, n in enumerate(lengths) for s in packer.add(i, n)] + list(packer.finish())
    assert time.process_time() - begin < 30  # some 2 s; far more if each placement looked at every example
    sizes = [sum(length for *_, length in s) for s in sequences]
    assert sum(sizes) == sum(lengths) and all(n == 2048 or n & (n - 1) == 0 for n in sizes)


def test_odd_rows(spark):
    docs = frame(spark, ODD)
    packed = packing.pack_documents(docs, tokenizer_file())
    rows = packed.collect()
    assert check_sequences(rows, packing.Limits()) == 0
    assert sum(r.length == r.doc_tokens == 1 for r in rows) == 3
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0
    for name, some in (("odd", docs), ("none", docs.limit(0))):
        path = work_path(spark, f"{name}-{np.random.default_rng().integers(1 << 60)}")
        token_files.write_token_files(some, path, tokenizer_file())
        back = token_files.read_token_files(spark, path).collect()
        assert sorted((r.doc_id is not None, r.doc_id) for r in back) == sorted((r.doc_id is not None, r.doc_id) for r in some.collect())
        total = 0
        for r in sorted(back, key=lambda r: r.start):
            assert r.start == total
            total += len(r.ids) // 4


def test_round_trip_in_document_order(spark, expected):
    rows, start = {r.doc_id: r for r in queries.round_trip_tokens(spark, SF001).collect()}, 0
    assert rows.keys() == expected.keys()
    for doc_id, ids in expected.items():
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 8])
def test_file_format(bits):
    rng, kept = np.random.default_rng(3), io.BytesIO()
    docs = [(i, rng.integers(0, 2**32 if i % 2 else 50_000, n, dtype=np.uint64).astype("<u4")) for i, n in enumerate([0, 5, 70_000, 1, 200_001, 0, 65_536])]
    kept.close, kept.size = lambda: None, lambda: len(kept.getvalue())
    writer = token_files.TokenFileWriter(kept, bits)
    for doc_id, ids in docs:
        writer.add(doc_id, ids.tobytes())
    writer.close()
    back, every = token_files.TokenFile(kept), np.concatenate([ids for _, ids in docs])
    assert [(d, i) for d, _, i in back.documents()] == [(d, i.tobytes()) for d, i in docs]
    for start, stop in ((0, 3), (65_530, 65_540), (131_072, 131_072), (100, 300_000)):
        assert (back.ids(start, stop) == every[start:stop]).all()
    if bits == 8:
        with pytest.raises(ValueError):
            token_files.TokenFile(type("Cut", (io.BytesIO,), {"size": lambda self: len(self.getvalue())})(kept.getvalue()[:-9]))
