"""Token counts and packing against whole-text encoding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm.packing import OpenBins, pack_documents
from ledgerline.llm.tokens import TextEncoder, token_counts

from .rows import PROSE, SCHEMA, documents, odd_documents, odd_texts


def whole(tokenizer, text):
    import tokenizers
    return tokenizers.Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("piece_chars", [20, 200_000])
def test_words_encode_as_whole_texts(name, piece_chars):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t for t in odd_texts() if t is not None]
    rng = random.Random(1)
    texts += [f"a{chr(c)}b {chr(c)}1  {chr(c)}" for c in range(0x3000) if name.startswith("byte")]
    texts += ["".join(rng.choice("ab .,\n\t'sé<|>") for _ in range(200)) for _ in range(200)]
    got = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(path, piece_chars).encode(texts)]
    if name.endswith(".model"):
        import sentencepiece
        want = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        import tokenizers
        want = [e.ids for e in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert got == want


def test_counts(spark, tokenizer):
    docs = odd_documents(spark)
    rows = token_counts(docs, tokenizer, batch_bytes=1000).collect()
    want = sorted((r.doc_id is None, r.doc_id or 0, len((r.text or "").encode()), len(whole(tokenizer, r.text or "")))
                  for r in docs.collect())
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)


def test_pack_keeps_every_id_once(spark, tokenizer):
    docs = documents(spark, odd_texts() + [PROSE * k for k in range(1, 60)]).repartition(2)
    rows = pack_documents(docs, tokenizer, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == zlib.crc32(bytes(r.ids))
    for r in docs.collect():
        pieces = sorted(by_doc[r.doc_id], key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [*whole(tokenizer, r.text or ""), 2]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert all(p.length == 64 for p in pieces[1:])
    total = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
        total += end
    assert len(by_sequence) <= 1.1 * total / 64 + 2


@pytest.mark.parametrize("blank", [" ", "\n", "\t"])
def test_very_long_white_space(spark, tokenizer, blank):
    text = "before" + blank * 2_000_000 + "after it"
    want = whole(tokenizer, text)
    docs = documents(spark, [text, PROSE])
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, tokenizer).collect()} == {0: len(want), 1: len(whole(tokenizer, PROSE))}
    pieces = sorted((r.piece, bytes(r.ids)) for r in pack_documents(docs, tokenizer).where("doc_id = 0").collect())
    assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [*want, 2]


def test_empty_table(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none, tokenizer).count() == token_counts(none, tokenizer).count() == 0


def test_fullest_bin_closes_first():
    bins = OpenBins(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third closes bin 1, the fullest
    assert bins.place(2) == (2, 8) and bins.place(4) == (0, 6)
    assert bins.place(1) == (3, 0)
