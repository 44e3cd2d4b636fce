"""Long byte strings that occur more than once in a corpus, and texts without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.run_index import matching_statistics
from emporium.llm.shingles import mix
from emporium.llm.store import stored

LENGTH = 400
# Windows of LENGTH bytes are grouped by the least hash of the GRAM-byte strings in them.
GRAM = 128
GRAMS = LENGTH - GRAM + 1
PLACES = 1 << 20
CHUNK = PLACES - LENGTH
# Passages that are indexed together; more of one group are dealt into blocks, and
# every pair of blocks is indexed.
BLOCK_PASSAGES = 1024
INDEX_BYTES = 1 << 20

_rng = np.random.default_rng(20240301)
_BYTES = _rng.integers(0, 2**63, size=256, dtype=np.uint64)
_FACTORS = _rng.integers(1, 2**63, size=8, dtype=np.uint64) | np.uint64(1)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of LENGTH bytes, the place of its least GRAM-byte string and that one's hash."""
    hashes, width = _BYTES[data], 1
    while width < GRAM:
        hashes = hashes[:-width] * _FACTORS[width.bit_length() - 1] + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    hashes = mix(hashes)
    # The place goes into the low bits, so that of equal strings the first counts.
    least = (hashes & ~np.uint64(PLACES - 1)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (GRAMS - width)], least[GRAMS - width :])
    place = (least & np.uint64(PLACES - 1)).astype(np.int64)
    return place, hashes[place]


def _passages(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, first window, number of windows) of runs of windows with one anchor.

    Windows of a run see their anchor at different distances, so no two of them are equal.
    """
    array = np.frombuffer(data, dtype=np.uint8)
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        place, anchor = _anchors(array[start : start + CHUNK + LENGTH - 1])
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        yield anchor[first].view(np.int64), first + start, np.diff(np.r_[first, len(place)])


def passages(docs: DataFrame) -> DataFrame:
    """(anchor, content, doc_id, start, windows): pieces that cover every window of LENGTH bytes.

    A window is in one piece only. Equal windows have the same anchor wherever they are.
    ``content`` is a hash of the piece's bytes.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_ids in np.array_split(np.arange(len(batch)), max(1, len(batch) // 500)):
                found = []
                for doc_id, text in zip(batch["doc_id"].iloc[doc_ids], batch["text"].iloc[doc_ids]):
                    data = (text or "").encode("utf-8", "surrogatepass")
                    for anchors, starts, counts in _passages(data):
                        content = [
                            xxhash.xxh3_128_digest(data[s : s + n + LENGTH - 1])
                            for s, n in zip(starts.tolist(), counts.tolist())
                        ]
                        found.append((anchors, content, np.full(len(starts), doc_id), starts, counts))
                if found:
                    anchors, content, ids, starts, counts = zip(*found)
                    yield pd.DataFrame(
                        {
                            "anchor": np.concatenate(anchors),
                            "content": [c for part in content for c in part],
                            "doc_id": np.concatenate(ids),
                            "start": np.concatenate(starts),
                            "windows": np.concatenate(counts),
                        }
                    )

    return docs.select("doc_id", "text").mapInPandas(
        cut, "anchor long, content binary, doc_id long, start long, windows int"
    )


def _indexed(group: pd.DataFrame) -> pd.DataFrame:
    """Ranges of windows in the group's pieces that also occur at another place in it."""
    group = group.drop_duplicates(["doc_id", "start"])
    sizes = group["bytes"].map(len).to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    lengths = matching_statistics(np.frombuffer(b"".join(group["bytes"]), dtype=np.uint8), ends)
    hit = np.r_[False, lengths >= LENGTH, False]
    first, last = np.flatnonzero(hit[1:-1] & ~hit[:-2]), np.flatnonzero(hit[1:-1] & ~hit[2:])
    piece = np.searchsorted(np.cumsum(sizes), first, side="right")
    offset = group["start"].to_numpy()[piece] - (np.cumsum(sizes) - sizes)[piece]
    return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[piece], "first": first + offset, "last": last + offset})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, first, last): ranges of byte offsets where a repeated string of LENGTH bytes starts.

    Pieces with an anchor of their own hold nothing that occurs elsewhere. Pieces with equal
    content repeat as a whole. Distinct pieces with a common anchor are read again and put
    into run-length indexes, which show exactly which of their windows repeat.
    """
    pieces = stored(passages(docs), "passages")
    kinds = pieces.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.first("doc_id").alias("doc_id"), F.first("start").alias("start"), F.first("windows").alias("windows")
    )
    kinds = stored(kinds, "passage-kinds")
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("n_kinds")).filter("n_kinds > 1")
    mixed = stored(kinds.join(groups, "anchor"), "mixed-passages")
    whole = pieces.join(kinds.filter("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    total = mixed.agg(F.coalesce(F.sum(F.col("windows") + LENGTH), F.lit(0))).first()[0]
    shards = total // INDEX_BYTES + 1
    blocks = F.ceil(F.col("n_kinds") / BLOCK_PASSAGES).cast("int")
    own = F.pmod(F.xxhash64("content"), blocks).cast("int")
    wanted = mixed.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", blocks.alias("blocks"), own.alias("own"))).alias("wanted")
    )
    texts = (
        wanted.join(docs.select("doc_id", F.encode("text", "UTF-8").alias("data")), "doc_id")
        .select("doc_id", "data", F.explode("wanted").alias("w"))
        .select(
            "doc_id",
            "w.*",
            F.substring("data", F.col("w.start").cast("int") + 1, F.col("w.windows") + LENGTH - 1).alias("bytes"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(F.col("anchor")).alias("index"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "blocks",
            "doc_id",
            "start",
            "bytes",
        )
    )
    part = texts.groupBy("index", "blocks", "low", "high").applyInPandas(_indexed, "doc_id long, first long, last long")
    return part.unionByName(
        whole.select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes of any 400-byte string that also starts elsewhere.

    Takes ``doc_id`` (unique) and ``text``; null counts as empty. Texts are UTF-8 bytes,
    strings lie within one document, and the same document counts as elsewhere, overlaps
    included. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the remaining bytes, which may break a character).
    """
    ranges = stored(repeated_windows(docs), "repeated-windows")
    marked = ranges.groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, first, last in zip(batch["doc_id"], batch["text"], batch["first"], batch["last"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                if first is None:
                    rows.append((doc_id, len(data), 0, 0, data))
                    continue
                order = np.argsort(first)
                starts, ends = first[order], np.maximum.accumulate(last[order]) + LENGTH
                new = np.r_[True, starts[1:] > ends[:-1]]
                starts, ends = starts[new], ends[np.r_[np.flatnonzero(new)[1:] - 1, len(ends) - 1]]
                kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
                rows.append((doc_id, len(data), len(data) - len(kept), len(starts), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        docs.select("doc_id", "text")
        .join(marked, "doc_id", "left")
        .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
