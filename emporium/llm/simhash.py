"""Near-duplicate documents by SimHash: texts whose fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.store import stored

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
# Shingles whose hashes are taken apart into bits at a time.
BLOCK = 1 << 15
# A fingerprint and all that differ from it in one bit.
BALL = BITS + 1


def fingerprint(text: str | None) -> int:
    """SimHash of a text as a signed 64-bit number.

    Each bit is 1 if it is set in over half of the hashes of the text's 3-word shingles,
    repeats included. Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text with fewer words is one shingle; null and wordless texts give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined, width = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())], dtype=">u8"
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[i : i + BLOCK].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, fingerprint long")


def _shared_bits(marks: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits of each pair set, as a 64 x 64 table."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy(dtype=">i8").view(np.uint8)
            bits = np.unpackbits(raw).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    cells = marks.select("fingerprint").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        table[cell] = n
    return table.reshape(BITS, BITS)


def group_bits(shared: np.ndarray, total: int, parts: int) -> list[int]:
    """Masks of equally large groups of bits, correlated bits together.

    What tends to vary together then counts as one difference, and the groups tell
    fingerprints apart as independently as they can.
    """
    mean = np.diag(shared) / max(total, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    alike = np.abs(shared / max(total, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    free, masks = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) / left:
            nearest = max(free, key=lambda b: alike[b, group].sum())
            free.remove(nearest)
            group.append(nearest)
        masks.append(sum(1 << b for b in group))
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def allocate(crowds: np.ndarray, widths: list[int], usual: float) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest search radius for each group of bits, and its estimated number of candidates.

    ``crowds`` has a row per fingerprint and a column per group: how many fingerprints
    agree in that group. Two fingerprints within MAX_DISTANCE bits agree up to r bits in
    some group whenever the values r + 1 add up to MAX_DISTANCE + 1; r = -1 leaves a group
    out. Groups with crowded values thus get small radii and others larger ones. Solved for
    all rows at once, group by group over the units r + 1 spent so far.
    """
    units = MAX_DISTANCE + 1
    best = np.full((units + 1, len(crowds)), np.inf)
    best[0] = 0
    chosen = []
    for i, width in enumerate(widths):
        probes = np.cumsum([1, width, width * (width - 1) // 2])
        cost = [np.zeros(len(crowds)), *[crowds[:, i] + p + (p - 1) * usual for p in probes]]
        options = np.full((units + 1, units + 1, len(crowds)), np.inf)
        for spent in range(units + 1):
            for own in range(spent + 1):
                options[spent, own] = best[spent - own] + cost[own]
        chosen.append(options.argmin(axis=1))
        best = options.min(axis=1)
    radii, left = np.empty((len(crowds), len(widths)), dtype=np.int64), np.full(len(crowds), units)
    for i in range(len(widths) - 1, -1, -1):
        own = chosen[i][left, np.arange(len(crowds))]
        radii[:, i], left = own - 1, left - own
    return radii, best[units]


def _flips(mask: int, radius: int) -> np.ndarray:
    """All ways to change up to ``radius`` bits of a group."""
    ones = np.array([1 << b for b in range(BITS) if mask >> b & 1], dtype=np.uint64)
    flips = [np.zeros(1, dtype=np.uint64)]
    if radius > 0:
        flips.append(ones)
    if radius > 1:
        i, j = np.triu_indices(len(ones), 1)
        flips.append(ones[i] | ones[j])
    return np.concatenate(flips).view(np.int64)


def _probes(marks: DataFrame, masks: list[int], usual: float) -> DataFrame:
    """Values that each fingerprint looks up, as (part, value, fingerprint).

    A fingerprint with so many candidates that its neighbourhood is smaller looks up every
    value within one bit of itself instead, as part -1: any two that are two bits apart
    have such a value in common.
    """
    widths = [bin(m).count("1") for m in masks]
    flips = [[_flips(m, r) for r in range(MAX_DISTANCE + 1)] for m in masks]
    ball = _flips((1 << BITS) - 1, 1)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(dtype=np.int64)
            crowds = np.ones((len(own), len(masks)))
            for row, found in enumerate(batch["crowds"]):
                for entry in found if found is not None else ():
                    crowds[row, entry["part"]] = entry["n"]
            radii, cost = allocate(crowds, widths, usual)
            crowded = cost > BALL
            searches = [(-1, own[crowded], ball, -1)]
            for part, mask in enumerate(masks):
                for radius in range(MAX_DISTANCE + 1):
                    searches.append((part, own[~crowded & (radii[:, part] == radius)], flips[part][radius], _signed(mask)))
            for part, chosen, changes, mask in searches:
                # A slice at a time, so that wide searches do not add up in memory.
                for i in range(0, len(chosen), 2000):
                    some = chosen[i : i + 2000]
                    values = ((some & mask)[:, None] ^ changes).ravel()
                    yield pd.DataFrame({"part": part, "value": values, "fingerprint": np.repeat(some, len(changes))})

    return marks.mapInPandas(look_up, "part int, value long, fingerprint long")


def near_fingerprints(marks: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within MAX_DISTANCE bits of each other.

    ``marks`` has one row per distinct ``fingerprint``. Close fingerprints may be linked
    through others instead of directly, but always end up in one component.
    """
    total = marks.count()
    # Two wide groups need more look-ups, three narrow ones find more strangers in large collections.
    parts = 3 if 3 * (1 + total / 2**21) < 34 * (1 + total / 2**32) else 2
    masks = group_bits(_shared_bits(marks), total, parts)
    entry = lambda i, m: F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value"))
    index = marks.select("fingerprint", F.inline(F.array(*[entry(i, m) for i, m in enumerate(masks)])))
    shared = stored(index.groupBy("part", "value").agg(F.count("*").alias("n")).filter("n > 1"), "crowds")
    crowds = index.join(shared, ["part", "value"]).groupBy("fingerprint").agg(F.collect_list(F.struct("part", "n")).alias("crowds"))
    usual = parts * total / 2 ** (BITS / parts)
    looked_up = stored(_probes(marks.join(crowds, "fingerprint", "left"), masks, usual), "probes")

    found = looked_up.filter("part >= 0").withColumnRenamed("fingerprint", "a").join(
        index.withColumnRenamed("fingerprint", "b"), ["part", "value"]
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    direct = found.filter(close & (F.col("a") != F.col("b"))).select("a", "b")
    # At most 65 fingerprints lie within one bit of a value, so these groups are small.
    around = looked_up.filter("part < 0").groupBy("value").agg(F.collect_set("fingerprint").alias("near"))
    through = around.filter(F.size("near") > 1).select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
    return direct.unionByName(through.filter("a <> b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of each document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row
    with ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    doc_id reachable over fingerprints that differ in at most two bits. Null, empty and
    wordless texts have the fingerprint zero and are linked like others. Rows without a
    doc_id take part, but never name a component.

    Documents with equal fingerprints are first reduced to one row, so groups of copies
    cost nothing further. The generalised pigeonhole principle then finds close pairs:
    correlated bits form groups, each fingerprint gets its own search radius per group, and
    what agrees there is checked on all bits.
    """
    signed = stored(fingerprints(docs), "fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    linked = connected_components(near_fingerprints(classes.select("fingerprint")))
    placed = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(first, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
