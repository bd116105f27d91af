"""Periodic runs in sequences of numbers, found in a grammar instead of the sequence itself.

Re-Pair replaces pairs of neighbouring symbols by new ones, the frequent first, until every
stretch is one symbol. A run (a part that repeats itself) is found where it crosses the boundary inside
the lowest symbol that holds it all. Each symbol is searched once, however often it occurs; what
is found is carried over to all its places.
"""

from __future__ import annotations

import numpy as np

#: A run is at least so long and repeats its period at least so often.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Numbers compared at once. Every so many neighbours in a run return a period later, in the run.
GRAM = 8
#: For periods from the first number on, this many neighbours at a symbol's boundary return a period away.
BOUNDARY_GRAMS = ((64, 32), (16, 8), (1, 4))


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` (a power of two) numbers from each place on; the last few places wrap around."""
    mixed, step = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while step < size:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.roll(mixed, -step) * np.uint64(0x94D049BB133111EB)
        step *= 2
    return mixed


def repeating_stretches(words: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Ranges outside which no run lies: there each :data:`GRAM` neighbours occur again in the same text.

    ``owner`` numbers the text of each place; no range spans two texts.
    """
    if len(words) < LEAST_WORDS:
        return []
    whole = np.zeros(len(words), bool)
    whole[:1 - GRAM] = owner[:1 - GRAM] == owner[GRAM - 1:]
    keys = grams(words, GRAM) ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    places = np.flatnonzero(whole)
    order = places[np.argsort(keys[places], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(words) + 1, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0))
    return [(a, b + GRAM - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b + GRAM - 1 - a >= LEAST_WORDS]


def _chosen(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places of pairs to replace together: no neighbour is more frequent, and none overlap."""
    _, number, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    # The frequent first; a hash decides between equals, so that long slopes don't delay the others.
    hashed = (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    rank = np.where(inside, (np.minimum(counts[number], (1 << 30) - 1).astype(np.int64) << 32) + hashed.astype(np.int64), -1)
    before, after = np.concatenate([[-1], rank[:-1]]), np.concatenate([rank[1:], [-1]])
    top = inside & (rank >= before) & (rank >= after)
    # In a row of one repeated pair, as in "a a a a", every second is taken.
    places = np.arange(len(top))
    since = places - np.maximum.accumulate(np.where(top & ~np.concatenate([[False], top[:-1]]), places, 0))
    return np.flatnonzero(top & (since % 2 == 0))


def re_pair(words: np.ndarray, stretches: list[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Replace pairs in rounds until each stretch is one symbol.

    Returns a (symbol, start, boundary, end) array for each round: every place at which a
    new symbol was put, with the boundary between its two parts.
    """
    spans = np.array(stretches, np.int64).reshape(-1, 2)
    lengths = spans[:, 1] - spans[:, 0]
    stretch = np.repeat(np.arange(len(spans)), lengths)
    start = np.arange(len(stretch)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(spans[:, 0], lengths)
    end = start + 1
    symbol = words[start].astype(np.int64)
    unused, rounds = int(words.max(initial=0)) + 1, []
    while True:
        inside = stretch[1:] == stretch[:-1]
        if not inside.any():
            return rounds
        _, dense = np.unique(symbol, return_inverse=True)
        pairs = dense[:-1].astype(np.int64) << 32 | dense[1:]
        at = _chosen(pairs, inside)
        kinds, number = np.unique(pairs[at], return_inverse=True)
        rounds.append((number + unused, start[at], start[at + 1], end[at + 1]))
        symbol[at], end[at] = number + unused, end[at + 1]
        unused += len(kinds)
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        symbol, start, end, stretch = symbol[keep], start[keep], end[keep], stretch[keep]


def _extent(words: np.ndarray, first: int, last: int, at: int, period: int) -> tuple[int, int]:
    """The longest part of words[first:last] around the equal places ``at`` and ``at + period`` that keeps the period."""
    ahead = words[at:last - period] != words[at + period:last]
    behind = words[first:at][::-1] != words[first + period:at + period][::-1]
    end = at + int(ahead.argmax()) if ahead.any() else last - period
    start = at - int(behind.argmax()) if behind.any() else first
    return start, end + period


def boundary_runs(words: np.ndarray, hashes: dict[int, np.ndarray], first: int, middle: int, last: int) -> set[tuple[int, int, int]]:
    """Runs (start, end, period) within words[first:last] that cross ``middle``.

    A run holds at least half of its words on one side of the boundary, hence one and a half periods. So
    the words next to the boundary return a period further on that side.
    """
    places, periods = [], []
    for k, (least, size) in enumerate(BOUNDARY_GRAMS):
        most = min(BOUNDARY_GRAMS[k - 1][0] - 1 if k else last - first, (last - first) // LEAST_TIMES)
        if most < least:
            continue
        keys = hashes[size]
        right = least + np.flatnonzero(keys[middle + least:min(middle + most, last - size) + 1] == keys[middle])
        places.append(np.full(len(right), middle))
        periods.append(right)
        edge = middle - size
        if edge >= first:
            left = keys[max(edge - most, first):max(edge - least + 1, first)][::-1]
            periods.append(least + np.flatnonzero(left == keys[edge]))
            places.append(edge - periods[-1])
    runs: set[tuple[int, int, int]] = set()
    if not places:
        return runs
    at, period = np.concatenate(places), np.concatenate(periods)
    order = np.argsort(period, kind="stable")
    at, period = at[order], period[order]
    while len(at):
        q = int(period[0])
        a, b = _extent(words, first, last, int(at[0]), q)
        left_over = np.ones(len(at), bool)
        left_over[0] = False
        if b - a >= max(LEAST_WORDS, LEAST_TIMES * q):
            runs.add((a, b, q))
            # Inside the run, multiples of its period only find it again.
            left_over &= (period % q != 0) | (at < a) | (at + period >= b)
        at, period = at[left_over], period[left_over]
    return runs


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs of all texts: rows (start, end, period), sorted by start, then period.

    ``words`` holds the texts one after the other, ``owner`` the number of each place's text.
    A run can't be extended either way without losing its period, which is its smallest.
    """
    nothing = np.empty((0, 3), np.int64)
    stretches = repeating_stretches(words, owner)
    if not stretches:
        return nothing
    hashes = {size: grams(words, size) for _, size in BOUNDARY_GRAMS}
    found = []
    for symbol, start, middle, end in re_pair(words, stretches):
        long = np.flatnonzero(end - start >= LEAST_WORDS)
        order = long[np.argsort(symbol[long], kind="stable")]
        for places in np.split(order, np.flatnonzero(np.diff(symbol[order])) + 1) if len(order) else ():
            one = places[0]
            for a, b, period in boundary_runs(words, hashes, int(start[one]), int(middle[one]), int(end[one])):
                moved = start[places] - start[one]
                found.append(np.stack([a + moved, b + moved, np.full(len(moved), period)], axis=1))
    if not found:
        return nothing
    runs = np.concatenate(found)
    # Of one range the smallest period counts; of one period the widest range.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])]
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Ranges of one period are told from those before by the farthest end so far.
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    widest = np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])
    runs = runs[widest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
