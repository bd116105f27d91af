"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Fingerprints that differ in few bits agree on most blocks of their bits, so they
meet in at least one bucket of equal blocks. Within buckets, 64 fingerprints are
compared at once: bit planes are stored vertically, and carry-save counters add
up the differing bits of all lanes with a few bitwise operations per plane.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import keep_one, small, stored, text_key

_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, words: int = 4) -> int:
    """64-bit SimHash of a UTF-8 text's lower-cased (A-Z) word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 (seed 42). A
    text with fewer words is one shingle; one without words gives 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(found)) - 1
    spans = zip(starts[:len(found) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row; the fingerprint as a signed long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_buffer().to_pybytes(), words) for t in batch.column("text")),
                                 np.uint64, len(batch)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(prints)],
                                             ["doc_id", "text_key", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", text_key().alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(hash_texts, f"doc_id {id_type}, text_key long, fingerprint long"))


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes, shape (64, lanes / 64): bit b of print i is bit i % 64 of word i // 64 in row b."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -len(prints) % 64))), axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


class _Counter:
    """Bit-sliced counts of up to 7 in all lanes; ``over`` stays set from 8 on."""

    def __init__(self, shape: tuple[int, ...]):
        self.ones, self.twos, self.fours, self.over = (np.zeros(shape, np.uint64) for _ in range(4))

    def _add(self, name: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Add two planes to a counter plane; returns the carry."""
        half, kept = a ^ b, getattr(self, name)
        setattr(self, name, half ^ kept)
        return (a & b) | (half & kept)

    def add(self, planes: list[np.ndarray]) -> None:
        """Add four planes of differing bits."""
        a, b, c, d = planes
        carry = self._add("twos", self._add("ones", a, b), self._add("ones", c, d))
        self.over |= self.fours & carry
        self.fours ^= carry

    def above(self, radius: int) -> np.ndarray:
        """Lanes with a count over ``radius`` (at most 7)."""
        more, equal = self.over.copy(), ~self.over
        for plane, bit in ((self.fours, 4), (self.twos, 2), (self.ones, 1)):
            if radius & bit:
                equal &= plane
            else:
                more |= equal & plane
                equal &= ~plane
        return more

    def only(self, cells: np.ndarray) -> None:
        self.ones, self.twos, self.fours, self.over = (x[cells] for x in (self.ones, self.twos, self.fours, self.over))


def near_pairs(prints: np.ndarray, first: int, last: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i < j, first <= i < last, of prints (uint64) within ``radius`` bits.

    A block is 64 lanes against one print; half way, blocks whose lanes all exceed the radius are abandoned.
    """
    planes, queries = _planes(prints[first:]), prints[first:last]
    masks = (queries >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1)) * _ALL
    count = _Counter((len(queries), planes.shape[1]))
    for k in range(0, 32, 4):
        count.add([planes[b] ^ masks[b][:, None] for b in range(k, k + 4)])
    who, word = np.nonzero(count.above(radius) != _ALL)
    count.only((who, word))
    for k in range(32, 64, 4):
        count.add([planes[b][word] ^ masks[b][who] for b in range(k, k + 4)])
    near = ~count.above(radius)
    cell, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = who[cell] + first, word[cell] * 64 + lane + first
    true = (j > i) & (j < len(prints))
    return i[true], j[true]


def _merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Put i[k] and j[k] in one set for all k; a set is named by its smallest member."""
    while len(i):
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def local_links(prints: np.ndarray, radius: int, step: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links (print, smallest-placed print of its group) that join all prints within ``radius`` of each other."""
    parent = np.arange(len(prints))
    for first in range(0, len(prints), step):
        _merge(parent, *near_pairs(prints, first, min(first + step, len(prints)), radius))
    linked = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[linked], prints[parent[linked]]


def link_fingerprints(prints: DataFrame, radius: int = 4, blocks: int = 6, tile: int = 1024) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``radius`` bits.

    Each fingerprint goes to one bucket for every choice of ``blocks - radius``
    blocks of its bits: whichever bits differ, one choice leaves them out. More
    blocks give smaller buckets and more copies. Buckets hold distinct
    fingerprints, so copies of a text don't swell them.
    """
    if not 0 <= radius < min(blocks, 8):
        raise ValueError("radius must be from 0 to 7 and below the number of blocks")
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m))) for n, m in enumerate(signed)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; whole buckets are compared, small ones many at a time."""
        def found(values: np.ndarray) -> pa.RecordBatch:
            a, b = local_links(np.unique(values).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[np.ndarray] = []
        size, last = 0, None
        for batch in batches:
            bucket, value = (batch.column(c).to_numpy() for c in ("bucket", "fingerprint"))
            starts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1]) if len(bucket) else []
            for a, b in zip(starts, [*starts[1:], len(bucket)], strict=True):
                if size >= tile and bucket[a] != last:
                    yield found(np.concatenate(held))
                    held, size = [], 0
                held.append(value[a:b])
                size, last = size + b - a, bucket[a]
        if held:
            yield found(np.concatenate(held))

    return (prints.select("fingerprint", F.explode(keys).alias("bucket")).repartition("bucket")
            .sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents linked, directly or through others, by fingerprints within ``radius`` bits.

    Returns a row per row of ``docs``: (doc_id, text_key, fingerprint as 16 hex
    digits, component_id, kept). ``component_id`` is the smallest doc_id of the group, a
    document without neighbours being its own; null ids don't name a group
    unless it has no other. Null and empty texts have fingerprint zero, which
    links like any other. ``kept`` is true for one text of each group, of the id that names it;
    rows that repeat id and text share it. An empty table gives no rows.
    """
    keys = stored(fingerprints(docs, words), "fingerprints")
    # min() takes a document with an id, then the smallest id, then one of its texts.
    lead = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key"))
    distinct = stored(keys.groupBy("fingerprint").agg(lead.alias("lead")), "distinct-fingerprints")
    parts = stored(connected_components(link_fingerprints(distinct.select("fingerprint"), radius)), "linked-fingerprints")
    linked = distinct.join(small(parts), distinct["fingerprint"] == parts["node"]).select("fingerprint", "component", "lead")
    leads = stored(linked.groupBy("component").agg(F.min("lead").alias("first")), "group-leads")
    groups = parts.join(small(leads), "component").select(F.col("node").alias("fingerprint"), "first")
    names = distinct.join(small(groups), "fingerprint", "left").select("fingerprint", F.coalesce("first", "lead").alias("first"))
    return (keys.join(names, "fingerprint")
            .select("doc_id", "text_key", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"),
                    (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document left of each group, that with the smallest doc_id; columns as they were."""
    return keep_one(docs, near_duplicates(docs, words, radius).select("doc_id", "text_key", "kept"))
