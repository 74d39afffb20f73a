"""Small sequential models of the recursive jobs, written independently of the Spark folds.

They walk every tick (and, for cycles, every cycle instant) one by one, with no
segmenting and no skipping, so they are slow but plainly correct.
"""

from __future__ import annotations

import math
from collections import defaultdict


def _ratio_ok(new, last, max_jump):
    diff = abs(new - last)
    if last == 0:
        q = math.nan if (diff == 0 or math.isnan(diff)) else math.inf
    else:
        q = diff / last
    return q <= max_jump


def admission_model(ticks, max_jump_of, ttl=10_000):
    """ticks: dicts with book, platform, rate_name, bid, ask, arrival_ms, seq.  Returns seq -> status."""
    by_series = defaultdict(list)
    for t in ticks:
        by_series[(t["book"], t["platform"], t["rate_name"])].append(t)
    out = {}
    for key, rows in by_series.items():
        rows.sort(key=lambda r: (r["arrival_ms"], r["seq"]))
        last = None
        for r in rows:
            if last is None or r["arrival_ms"] - last["arrival_ms"] > ttl:
                out[r["seq"]] = "FIRST"
                last = r
                continue
            mj = max_jump_of(key[1], key[2])
            if mj is not None and not (_ratio_ok(r["bid"], last["bid"], mj) and _ratio_ok(r["ask"], last["ask"], mj)):
                out[r["seq"]] = "REJECTED"
                continue
            out[r["seq"]] = "UPDATE"
            last = r
    return out


def cycles_model(ticks, universe, max_jump_of, ttl=10_000, keep=10, interval=100, anchor="USDTRY", quorum=2,
                 partial=False, accept=None, left=None, waiting=None, until=None, kept=None, lacking=None):
    """Exact cycles, evaluating every cycle instant.  Returns {(book, cycle_ms): {platform/name: (bid, ask)}}.

    ``left`` gets, by book and fired cycle, the number of active quotes left and their newest and oldest time;
    with ``until``, ticks and cycles end there and ``kept`` gets each live series' retained ticks.
    ``waiting`` gets each book's cycles that had an anchor quote but didn't fire, and ``lacking`` the
    instruments that each cycle had too few platforms of.
    """
    by_book = defaultdict(list)
    for t in ticks:
        by_book[t["book"]].append(t)
    fired = {}
    labels = {}
    for book, rows in by_book.items():
        rows = sorted((r for r in rows if until is None or r["arrival_ms"] <= until), key=lambda r: (r["arrival_ms"], r["seq"]))
        if not rows:
            continue
        series = {}

        def live(s, now):
            st = series.get(s)
            if st is not None and now - st["refreshed"] > ttl:
                del series[s]
                return None
            return st

        def cycle(c):
            snap = {}
            for s in list(series):
                st = live(s, c)
                if st is None:
                    continue
                act = [e for e in st["hist"] if e["active"]]
                if act:
                    snap[s] = max(act, key=lambda e: (e["ts_ms"], e["arrival_ms"], e["seq"]))
            counts = defaultdict(int)
            for (_, name) in snap:
                counts[name] += 1
            if lacking is not None:
                lacking[(book, c)] = [n for n in {anchor, *universe} if counts[n] < quorum]
            if counts[anchor] < quorum or (not partial and any(counts[u] < quorum for u in universe)):
                if waiting is not None and counts[anchor]:
                    waiting.add((book, c))
                return
            if partial:
                snap = {s: e for s, e in snap.items() if counts[s[1]] >= quorum and s[1] in {anchor, *universe}}
            fired[(book, c)] = {s: (e["bid"], e["ask"]) for s, e in snap.items()}
            for s, e in snap.items():
                for h in series[s]["hist"]:
                    if h["ts_ms"] == e["ts_ms"]:
                        h["active"] = False
                series[s]["refreshed"] = c
            if left is not None:
                times = [h["ts_ms"] for st in series.values() for h in st["hist"] if h["active"]]
                left[(book, c)] = (len(times), max(times, default=None), min(times, default=None))

        start = (rows[0]["arrival_ms"] // interval) * interval
        end = rows[-1]["arrival_ms"] + ttl + interval * (keep * 8 + 4) if until is None else until
        i = 0
        c = start
        while c <= end or i < len(rows):
            while i < len(rows) and rows[i]["arrival_ms"] <= c:
                r = rows[i]
                i += 1
                s = (r["platform"], r["rate_name"])
                st = live(s, r["arrival_ms"])
                if st is None:
                    series[s] = {"last": r, "refreshed": r["arrival_ms"], "hist": []}
                    labels[r["seq"]] = "FIRST"
                else:
                    mj = max_jump_of(*s)
                    if mj is not None and not (_ratio_ok(r["bid"], st["last"]["bid"], mj)
                                               and _ratio_ok(r["ask"], st["last"]["ask"], mj)) or (
                            accept and not accept(*s, st["last"], r, st["hist"])):
                        labels[r["seq"]] = "REJECTED"
                        continue
                    labels[r["seq"]] = "UPDATE"
                    st["last"] = r
                    st["refreshed"] = r["arrival_ms"]
                st = series[s]
                st["hist"].insert(0, dict(r, active=True))
                del st["hist"][keep:]
            if until is None or c <= until:
                cycle(c)
            c += interval
        if kept is not None:
            kept.update({(book, *s): live(s, until)["hist"] for s in list(series) if live(s, until)})
    return fired, labels


def cross_rates_model(snapshot, universe, anchor="USDTRY"):
    """Built-in pricing of one fired snapshot: {rate_name: (bid, ask)}."""
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for (_, name), (b, a) in snapshot.items():
        sums[name][0] += b
        sums[name][1] += a
        sums[name][2] += 1
    mean = {n: (v[0] / v[2], v[1] / v[2]) for n, v in sums.items()}
    ab, aa = mean[anchor]
    out = {}
    for u in universe:
        b, a = mean[u]
        name = u[:-3] + "TRY" if u.endswith("USD") else u
        out[name] = (b, a) if u == anchor else (ab * b, aa * a)
    return out


def outbox_model(rates, waiting, outage, ttl=10_000, keep=10, interval=100):
    """Sends and delivery of each rate, cycle by cycle.  ``rates`` holds (book, cycle_ms, name)."""
    result = {}
    for book, name in {(b, n) for b, _, n in rates}:
        made = {c for b, c, n in rates if (b, n) == (book, name)}
        box, touched, c = [], 0, min(made)
        while c <= max(made) or any(r["delivered"] is None for r in box):
            if c - touched > ttl:
                box = []
            if c in made:
                box.append({"sends": 0, "delivered": None})
                result[(book, c, name)] = box[-1]
                box, touched = box[-keep:], c
            open_ = [r for r in box if r["delivered"] is None]
            if open_ and (book, c) not in waiting:
                open_[-1]["sends"] += 1
                if not outage(c):
                    open_[-1]["delivered"] = touched = c
            c += interval
    return {k: (r["sends"], r["delivered"]) for k, r in result.items()}
