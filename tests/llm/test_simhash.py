"""SimHash fingerprints and their components against plain versions."""

import random

import numpy as np
import pytest

from emporium.llm import simhash
from tests.llm import brute


def test_equals_plain_version(docs, pairs, none):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    marks = brute.fingerprints(pairs)
    first = brute.close_components(marks)
    assert got == {i: (f"{m:016x}", first[i]) for i, m in marks.items()}
    assert simhash.near_duplicates(none).count() == 0


def clouds(seed, centres, members, flips):
    """Made-up fingerprints around common centres."""
    r = random.Random(seed)
    marks = {r.getrandbits(64) for _ in range(50)}
    for _ in range(centres):
        centre = r.getrandbits(64)
        for _ in range(members):
            mark = centre
            for b in r.sample(range(64), r.randint(0, flips)):
                mark ^= 1 << b
            marks.add(mark)
    return sorted(marks)


@pytest.mark.parametrize("centres, members, flips", [(40, 5, 4), (2, 400, 3), (0, 0, 0)])
def test_links_connect_close_fingerprints(spark, centres, members, flips):
    marks = clouds(1, centres, members, flips)
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    number = {m[0]: i for i, m in enumerate(signed)}
    want = brute.close_components(dict(enumerate(marks)))
    root = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            i, j = number[a], number[b]
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    assert root == [want[i] for i in range(len(marks))]


def test_radii_always_suffice():
    r = np.random.default_rng(2)
    for widths in ([22, 21, 21], [32, 32]):
        radii, _ = simhash.allocate(r.integers(1, 500, (1000, len(widths))).astype(float), widths, 0.1)
        assert ((radii + 1).sum(axis=1) == simhash.MAX_DISTANCE + 1).all() and (radii >= -1).all()


def test_correlated_bits_stay_together():
    shared = np.full((64, 64), 25.0)
    for b in range(64):
        shared[b, b] = 50
        shared[b, b ^ 1] = 50
    for mask in simhash.group_bits(shared, 100, 2):
        assert all((mask >> b & 1) == (mask >> (b ^ 1) & 1) for b in range(64))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c"), (5, None), (6, " ")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, 2), (2, 2), (2, 2), (5, 5), (6, 5)]
