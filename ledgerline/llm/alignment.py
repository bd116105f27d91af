"""Cheapest edits that turn a conversation's roles into alternating turns.

A conversation is given as one letter per row: the initial of its role (s, u, a, or o for any
other), in capitals if its text is cut off, or x if the row has to go. The roles wanted are
nothing, or user and assistant in turn after an optional system row: ``(s?(ua)+)?``.

Edits are D (delete, 3), I (insert an empty user or assistant row, 2), K (keep, 0) and R (change
the role to user or assistant, 2); a cut-off row that stays costs 1 more. Of the cheapest edits
those whose letters come first in the alphabet are taken.
"""

from __future__ import annotations

from functools import lru_cache

#: Rows aligned at once. Longer conversations are joined from stretches of this length.
STRETCH = 8
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: What completes a conversation that stops in each state.
ENDING = {START: "", AFTER_SYSTEM: "II", AFTER_USER: "I", AFTER_ASSISTANT: ""}
FAR = 1 << 60


def _turns(after: int, length: int) -> str:
    return ("au" if after == AFTER_USER else "ua") * (length // 2 + 1)


def _end(after: int, target: str) -> int:
    return {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}[target[-1]] if target else after


def _stay(row: str, role: str) -> int:
    """Cost of letting a row stand for ``role``."""
    if row == "x" or role == "s" != row.lower():
        return FAR
    return (row.lower() != role) * 2 + row.isupper()


def align(rows: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits from ``rows`` to exactly the roles ``target``, None if they cost more than ``limit``.

    The table holds what is left to pay from each cell on. Cells that need more insertions or
    deletions than the limit pays for are left out. Nothing is inserted after the last row.
    """
    n, m = len(rows), len(target)

    def shift(by: int) -> int:
        return 2 * by if by > 0 else -3 * by

    left = [{} for _ in range(n + 1)]
    left[n][m] = 0
    for i in range(n - 1, -1, -1):
        below, here = left[i + 1], left[i]
        for j in range(min(m, i + limit // 2), max(0, i - limit // 3) - 1, -1):
            if shift(j - i) + shift(m - j - n + i) > limit:
                continue
            cost = below.get(j, FAR) + 3
            if j < m:
                cost = min(cost, below.get(j + 1, FAR) + _stay(rows[i], target[j]))
                if target[j] != "s":
                    cost = min(cost, here.get(j + 1, FAR) + 2)
            if cost <= limit:
                here[j] = cost
    if 0 not in left[0]:
        return None
    i = j = 0
    edits = []
    while i < n:
        now = left[i][j]
        if left[i + 1].get(j, FAR) + 3 == now:
            edits.append("D")
            i += 1
        elif j < m and target[j] != "s" and left[i].get(j + 1, FAR) + 2 == now:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if rows[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return left[0][0], "".join(edits)


@lru_cache(maxsize=100_000)
def stretch(rows: str, after: int) -> dict[int, tuple[int, str]]:
    """The best (cost, edits) of a stretch for every state it can end in, when it follows ``after``.

    Every length of the wanted roles is tried, the likeliest first, unless it can't be as cheap as the best so far.
    """
    gone = rows.count("x")
    stay = len(rows) - gone
    best: dict[int, tuple[int, str]] = {}

    def least(length: int) -> int:
        return 3 * gone + max(2 * (length - stay), 3 * (stay - length))

    for length in sorted(range(2 * stay + 2), key=least):
        for lead in ("", "s") if after == START and length else ("",):
            target = (lead + _turns(after, length))[:length]
            end = _end(after, target)
            limit = best[end][0] if end in best else 6 * len(rows)
            found = align(rows, target, limit) if least(length) <= limit else None
            if found:
                best[end] = min(best.get(end, found), found)
    return best


def cheapest(rows: str) -> tuple[int, str]:
    """Cost and letters of the edits for a whole conversation of any length.

    Stretches are joined by what is left to pay from their ends on. Since each ends with an
    edit of its last row, no stretch's letters begin another's of the same rows, so comparing
    them one after the other finds the first in the alphabet.
    """
    parts = [rows[i:i + STRETCH] for i in range(0, len(rows), STRETCH)]
    to_pay = [{state: 2 * len(edits) for state, edits in ENDING.items()}]
    for k in range(len(parts) - 1, -1, -1):
        to_pay.append({after: min(cost + to_pay[-1][end] for end, (cost, _) in stretch(parts[k], after).items())
                       for after in (range(4) if k else (START,))})
    to_pay.reverse()
    state, letters = START, []
    for k, part in enumerate(parts):
        _, edits, state = min((cost + to_pay[k + 1][end], edits, end) for end, (cost, edits) in stretch(part, state).items())
        letters.append(edits)
    return to_pay[0][START], "".join(letters) + ENDING[state]
