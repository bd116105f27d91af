"""Chat conversations as token ids with a loss mask, assembled segment by segment.

A turn is laid out as START role NEWLINE text END NEWLINE. START and END are reserved
ids past the tokenizer's vocabulary, spliced between separately encoded segments,
so no text can produce them. Strings in a text that look like control strings are
escaped, and come back unchanged when read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encoder

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    r"""Break every ``<|`` with a backslash; ``<\|`` gets one more, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _head(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(head: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import tokenizers
    model = tokenizers.Tokenizer.from_file(path)
    return model, model.get_vocab_size()


def assemble(turns: list[tuple[str, str]], path: str, learn_from: str = "assistant") -> list[tuple[bytes, bytes]]:
    """(ids, mask) for each (role, text): 32-bit ids, and a byte per id that is 1 on text to learn from."""
    reserved = _vocabulary(path)[1]
    parts = encoder(path).encode([x for role, text in turns for x in (_head(role) + "\n", escape(text))] + ["\n"])
    newline, out = parts.pop(), []
    start, end = (np.array([reserved + k], "<u4").tobytes() for k in (0, 1))
    for (role, _), head, text in zip(turns, parts[::2], parts[1::2], strict=True):
        segments = [start, head, text, end, newline]
        places = np.cumsum([0] + [len(s) // 4 for s in segments])
        change = np.zeros(places[-1] + 1, np.int8)
        if role == learn_from:
            np.add.at(change, places[2:4], [1, -1])
        out.append((b"".join(segments), np.cumsum(change[:-1], dtype=np.int8).tobytes()))
    return out


def read_turn(ids: bytes, mask: bytes, path: str) -> tuple[str, str, str, int]:
    """(role, text, text under the mask, characters of the laid-out turn) from a turn's ids."""
    model, reserved = _vocabulary(path)
    found, learn = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8) == 1
    decode = lambda part: model.decode(part.tolist(), skip_special_tokens=False)
    start, end = np.flatnonzero(found == reserved)[0], np.flatnonzero(found == reserved + 1)[0]
    inside = decode(found[start + 1:end])
    head, _, text = inside.partition("\n")
    size = len(START) + len(inside) + len(END) + len(decode(found[end + 1:]))
    return _role(head), unescape(text), unescape(decode(found[learn])), size


def format_turns(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Lay out every row of (conv_id, turn, role, text): (conv_id, turn, ids, mask).

    Rows are encoded on their own, so a long conversation is spread over tasks;
    its rows in the order of ``turn`` are the whole. Null roles and texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                turns = list(zip(part.column("role").to_pylist(), part.column("text").to_pylist(), strict=True))
                ids, mask = zip(*assemble(turns, tokenizer), strict=True)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("turn"), pa.array(ids, pa.binary()),
                                                  pa.array(mask, pa.binary())], ["conv_id", "turn", "ids", "mask"])

    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.mapInArrow(run, "conv_id long, turn long, ids binary, mask binary")


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read laid-out conversations back and sum each up in a row.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars). Digests run along the sorted rows of a partition, so a
    conversation of any length takes constant memory. Rows with one ``turn`` stand
    in the order of their ids. An empty table gives no rows.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def closed() -> tuple:
            return now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]

        for batch in batches:
            for conv, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "mask")), strict=True):
                if now is None or now[0] != conv:
                    if now is not None:
                        done.append(closed())
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, size = read_turn(ids, mask, tokenizer)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += size
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], schema)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, closed(), strict=True))], schema)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
