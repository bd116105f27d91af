"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import by_bytes, encoder


class OpenBins:
    """Bounded-space best-fit: at most ``most`` bins are open.

    Bit f of ``free`` is set while some open bin has f tokens of free space, so
    the tightest bin for a piece is the lowest set bit from its length up.
    When a new bin is needed and none may be opened, the fullest closes.
    """

    def __init__(self, capacity: int, most: int, first_id: int = 0):
        self.capacity, self.most = capacity, most
        self.free, self.open, self.next_id = 0, 0, first_id
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        stack = self.bins[space]
        bin_id = stack.pop()
        if not stack:
            self.free &= ~(1 << space)
        self.open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) for a piece of ``length`` tokens, 1 to the capacity."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            bin_id = self._take(space)
        else:
            space, bin_id = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(bin_id)
            self.free |= 1 << left
            self.open += 1
        return bin_id, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   open_bins: int = 65_536, window_bytes: int = 16 << 20) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: (doc_id, piece, start, length, ids, sequence_id,
    offset). ``ids`` holds little-endian unsigned 32-bit token ids; a document's
    ids end with ``end_id``. Only documents longer than ``capacity`` are cut;
    all their pieces but the first are full. ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence.

    Each partition packs its own documents as they stream past, so nothing is
    shuffled and a lost task repeats with the same result. Within a window of
    ``window_bytes`` of text the longest pieces are placed first. A null or
    empty text is the end id alone; repeated rows are packed once each; an
    empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for a, b in by_bytes(batch.column("text"), window_bytes):
                pieces = []
                texts = batch.column("text").slice(a, b - a)
                at = a
                for c, d in by_bytes(texts, 4 << 20):
                    for ids in encoder(tokenizer).encode(texts.slice(c, d - c).to_pylist()):
                        ids += end
                        n, start, k = len(ids) // 4, 0, 0
                        while start < n:
                            stop = start + ((n - start) % capacity or capacity)
                            pieces.append((at, k, start, stop - start, ids[4 * start:4 * stop]))
                            start, k = stop, k + 1
                        at += 1
                pieces.sort(key=lambda p: -p[3])
                places = [bins.place(p[3]) for p in pieces]
                row, piece, start, length, ids = zip(*pieces, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(pack, f"doc_id {id_type}, piece int, start long, length long, ids binary, "
                              "sequence_id long, offset long"))
