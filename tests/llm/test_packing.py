"""The choice of bins against a plain best fit over all open bins."""

import random

import pyarrow as pa
import pytest

from vaultwerk.llm.packing import pack_block


def check_choices(docs, bin_of, capacity):
    """Follow the documents by falling size: each must lie in one of the tightest bins that took it without a conflict."""
    bins = {}
    for i in sorted(range(len(docs)), key=lambda i: -docs[i][0]):
        size, source, cluster = docs[i]
        rooms = [r for r, held in bins.values() if r >= size and not any(s == source or c == cluster is not None for s, c in held)]
        room, held = bins.setdefault(bin_of[i], (capacity, []))
        assert room == min(rooms, default=capacity) and (rooms or not held)
        bins[bin_of[i]] = room - size, [*held, (source, cluster)]


@pytest.mark.parametrize("sources", [3, 64, 500])
def test_tightest_bin_without_a_conflict(sources):
    """Also with more sources and clusters than a bitmap has bits."""
    draw = random.Random(sources)
    docs = [(draw.randint(1, 400), draw.randrange(sources), draw.choice([None, *range(300)])) for _ in range(1500)]
    columns = [pa.chunked_array([pa.array(x, pa.int64())]) for x in (range(len(docs)), *zip(*docs))]
    found, _ = pack_block(pa.Table.from_arrays(columns, ["id", "size", "source", "cluster"]), 2048)
    rows = found.to_pylist()
    check_choices(docs, {r["id"]: r["bin"] for r in rows}, 2048)
    bins = {}
    for row in rows:
        bins.setdefault(row["bin"], []).append((row["bin_offset"], row["bin_offset"] + row["words"]))
    for spans in map(sorted, bins.values()):
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
