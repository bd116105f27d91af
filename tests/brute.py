"""Plain-Python versions of the page and record rules, used as test oracles."""

from __future__ import annotations

import json
from collections import defaultdict

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def decode_days(rows) -> dict[tuple, list | None]:
    """{(feed, ds): [(page, pos, element), ...] for ok days, None for failed days}."""
    pages: dict[tuple, tuple] = {}
    for feed, ds, page, status, body in rows:
        pages[(feed, ds, page)] = (status, body)
    by_day: dict[tuple, dict] = defaultdict(dict)
    for (feed, ds, page), reply in pages.items():
        by_day[(feed, ds)][page] = reply
    out: dict[tuple, list | None] = {}
    for day, replies in by_day.items():
        stops = [p for p, (status, _) in replies.items() if status == 404]
        if not stops:
            out[day] = None
            continue
        records: list | None = []
        for p in range(1, min(stops)):
            status, body = replies.get(p, (None, None))
            try:
                arr = json.loads(body) if status == 200 else None
            except ValueError:
                arr = None
            if not isinstance(arr, list):
                records = None
                break
            records.extend((p, i, e) for i, e in enumerate(arr))
        out[day] = records
    return out


def valid_sale(e) -> bool:
    """A JSON object whose client, purchase_date and product are strings and price a 32-bit integer."""
    if not isinstance(e, dict):
        return False
    if not all(isinstance(e.get(k), str) for k in ("client", "purchase_date", "product")):
        return False
    price = e.get("price")
    return isinstance(price, int) and not isinstance(price, bool) and INT_MIN <= price <= INT_MAX


def canonical(value) -> str:
    """JSON text of a value with sorted keys and whole floats as integers, for value comparison."""
    def walk(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: walk(x) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x) for x in v]
        return v
    return json.dumps(walk(value), sort_keys=True)
