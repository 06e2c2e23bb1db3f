"""Plain-Python versions of the satellite and fact loads, batch by batch,
used to check the distributed builds on small inputs."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, float):
        import decimal

        t = format(decimal.Decimal(repr(v)), "f")
        return t if "." in t else t + ".0"
    return str(v)


def H(*values) -> str:
    return hashlib.sha256("||".join(t for t in map(text, values) if t is not None).encode()).hexdigest()


def satellite(rows, key, attrs):
    """rows: dicts with batch_id; returns {(key, hash_diff, batch)} inserted."""
    per_batch = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r[key] is None:
            continue
        per_batch[r["batch_id"]][r[key]].add(H(*[r[a] for a in attrs]))
    latest: dict = {}
    out = set()
    for b in sorted(per_batch):
        for k, hashes in per_batch[b].items():
            ins = hashes - latest.get(k, set())
            if ins:
                latest[k] = ins
                out |= {(k, x, b) for x in ins}
    return out
