"""Static binary-fuse filters over 64-bit digests, built and probed with numpy.

A filter answers "maybe present" for every key it was built from and for about
one foreign key in 256, at some nine bits a key. It can't be changed after it is built.
"""

from __future__ import annotations

import math

import numpy as np

_HEAD = np.dtype([("seed", "<u8"), ("segment", "<u8"), ("starts", "<u8")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h


def _slots(h: np.ndarray, segment: int, starts: int) -> np.ndarray:
    """Three slots for each key, in three neighbouring segments; shape (3, keys)."""
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    return np.stack([first, (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inside),
                     (first + np.uint64(2 * segment)) ^ (h & inside)]).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Filter of the given uint64 keys, which may repeat; any number, none included."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    size = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(size / segment) - 2) * segment
    for seed in range(1, 1000):
        h = _mix(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
        order = _peel(_slots(h, segment, starts), starts + 2 * segment)
        if order is not None:
            break
    else:
        raise RuntimeError("no seed gives a filter for these keys")
    table, slots, prints = np.zeros(starts + 2 * segment, np.uint8), _slots(h, segment, starts), _prints(h)
    for who, where in reversed(order):
        a, b, c = slots[:, who]
        table[where] = 0
        table[where] = prints[who] ^ table[a] ^ table[b] ^ table[c]
    head = np.array([(seed * 0x9E3779B97F4A7C15 % 2**64, segment, starts)], _HEAD)
    return head.tobytes() + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot that each has to itself), until no key is left; None if some stay."""
    keys = np.arange(slots.shape[1])
    count = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # exclusive or of the keys in a slot: the key itself once it is alone
    for row in slots:
        np.bitwise_xor.at(owner, row, keys)
    order, left, alone = [], len(keys), np.flatnonzero(count == 1)
    while len(alone):
        who, at = np.unique(owner[alone], return_index=True)
        order.append((who, alone[at]))
        left -= len(who)
        for row in slots[:, who]:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(owner, row, who)
        touched = np.unique(slots[:, who])
        alone = touched[count[touched] == 1]
    return None if left else order


def contains(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key, whether it may be in the filter."""
    seed, segment, starts = (int(x) for x in np.frombuffer(blob, _HEAD, 1)[0])
    table, h = np.frombuffer(blob, np.uint8, offset=_HEAD.itemsize), _mix(keys, seed)
    a, b, c = _slots(h, segment, starts)
    return (table[a] ^ table[b] ^ table[c]) == _prints(h)
