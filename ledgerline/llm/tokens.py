"""Token counts of whole texts with public tokenizers.

Long texts are cut at safe boundaries, single spaces between two characters that
are not white space. No token spans such a boundary, so the pieces encode to the same
ids as the whole text, and no call to a tokenizer holds more than a bounded piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GAP = re.compile(r"(?<=\S) (?=\S)")

#: How byte-level vocabularies split texts before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level(spec: dict) -> Callable[[list[str]], list[bytes]] | None:
    """Fast encoder for a plain byte-level vocabulary, None if the file asks for anything else.

    Its ids are merge ranks as well, so tiktoken gives the same ids, several times faster.
    """
    import tiktoken
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    split = {k: v for k, v in (spec.get("pre_tokenizer") or {}).items() if k != "trim_offsets"}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    simple = all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    if split != plain or spec.get("normalizer") or not simple:
        return None
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(byte[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        return None
    model = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda texts: [model.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() for t in texts]


def _tokenizers(path: str) -> Callable[[list[str]], list[bytes]]:
    import tokenizers
    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [np.array(e.ids, "<u4").tobytes() for e in model.encode_batch(texts, add_special_tokens=False)]


def _library(path: str) -> Callable[[list[str]], list[bytes]]:
    """Function from texts to their ids as little-endian unsigned 32-bit numbers."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [np.array(ids, "<u4").tobytes() for ids in model.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as file:
        fast = _byte_level(json.load(file))
    if not fast:
        return _tokenizers(path)

    def encode(texts: list[str]) -> list[bytes]:
        try:
            return fast(texts)
        except ValueError:  # tiktoken gives up on about a million white-space characters in a row
            if len(texts) > 1:
                return [encode([t])[0] for t in texts]
            return _tokenizers(path)(texts)

    return encode


class TextEncoder:
    """Encodes texts of any length, in pieces of about ``piece_chars`` characters."""

    def __init__(self, path: str, piece_chars: int = 200_000):
        self._encode, self._piece_chars = _library(path), piece_chars
        self._marks_start = path.endswith(".model")  # as it marks a space, which a later piece then goes without

    def _pieces(self, text: str) -> Iterator[str]:
        start = at = 0
        while len(text) - at > self._piece_chars and (gap := _GAP.search(text, at + self._piece_chars)):
            yield text[start:gap.start()]
            at = gap.start()
            start = at + self._marks_start
        yield text[start:]

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [list(self._pieces(t)) for t in texts]
        ids = iter(self._encode([p for cut in pieces for p in cut]))
        return [b"".join(next(ids) for _ in cut) for cut in pieces]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)


def by_bytes(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each; a longer text is a range of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    start = size = 0
    for i, n in enumerate(sizes.tolist()):
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(sizes):
        yield start, len(sizes)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, batch_bytes: int = 4 << 20) -> DataFrame:
    """Bytes and tokens of every text: (doc_id, n_bytes, n_tokens, over_limit).

    ``tokenizer`` is the path of a .json (tokenizers) or .model (sentencepiece)
    file that every worker can read. No begin, end or padding tokens are
    added and nothing is truncated; a special string inside a text counts as
    the library encodes it. A null text counts as empty, with 0 tokens; repeated
    rows and null ids give a row each; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lengths = batch.column("text"), []
            for a, b in by_bytes(texts, batch_bytes):
                lengths += [len(x) // 4 for x in encoder(tokenizer).encode(texts.slice(a, b - a).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(lengths, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
