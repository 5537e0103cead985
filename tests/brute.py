"""Plain-Python versions of the apportioning, with exact fractions, to test against."""

from collections import defaultdict
from fractions import Fraction


def _rank_key(err, total, value):
    return (
        err is None,
        -(err or 0),
        total is None,
        -(total or 0),
        value is None,
        value.encode("utf-8") if value is not None else b"",
    )


def brute_steps(rows, units=1000, method="relative"):
    """rows: (group, value, total) with unique (group, value).

    Returns {(group, value): dict(S, base, err, rank, k, units)}.
    """
    groups = defaultdict(list)
    for g, v, t in rows:
        groups[g].append((v, t))
    out = {}
    for g, items in groups.items():
        non_null = [t for _, t in items if t is not None]
        s = sum(non_null) if non_null else None
        ok = s not in (None, 0)
        info = {}
        for v, t in items:
            if not ok or t is None:
                info[v] = dict(S=s, base=None, rem=None, err=None, t=t)
                continue
            base = (units * t) // s
            rem = units * t - s * base
            if method == "relative":
                err = Fraction(0) if t == 0 else Fraction(rem, units * t)
            else:
                err = Fraction(rem)
            info[v] = dict(S=s, base=base, rem=rem, err=err, t=t)
        order = sorted(info, key=lambda v: _rank_key(info[v]["err"], info[v]["t"], v))
        k = units - sum(info[v]["base"] for v in info if info[v]["base"] is not None) if ok else None
        for pos, v in enumerate(order):
            d = info[v]
            d["rank"] = pos
            d["k"] = k
            d["units"] = None if d["base"] is None else d["base"] + (1 if pos < k else 0)
            out[(g, v)] = d
    return out
