"""How the tokens of two vocabularies correspond: an inverted index of the token pairs that end together."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.pieces import SPACE
from emporium.llm.store import stored

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# A run of white space before other text takes a stack frame per character, so long ones are cut out first.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}(?=.)", re.DOTALL)
# Documents whose bitmaps are built together: 256 bytes of 8 documents each.
BLOCK_DOCS = 2048
# A block also ends after so many links, so that long documents do not add up.
BLOCK_LINKS = 2_000_000
# Characters aligned at a time.
BATCH_CHARS = 1_000_000
# Bits for a token id of B beside one of A.
ID_BITS = 24

ALIGNED = pa.schema(
    [
        ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
        ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
        ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("octets", pa.binary()), ("bits", pa.binary()),
    ]
)
ALIGNED_TYPES = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "a int, b int, plane int, octets binary, bits binary"
)


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as signs from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True, eq=False)
class TokenizerPair:
    """Tokens of a byte-level BPE vocabulary (A) with their ids, and the content of a SentencePiece model (B)."""

    ranks: dict[bytes, int]
    model: bytes
    key: str


def load_pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    """Read both vocabularies. Only this machine needs the files."""
    with open(byte_level_file, encoding="utf-8") as f:
        spec = json.load(f)
    signs, special = _byte_of_sign(), {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(signs[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    joined = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"])
    merged = [ranks[bytes(signs[c] for c in m)] for m in joined]
    if merged != sorted(merged):
        raise ValueError("ids of the byte-level vocabulary do not follow the order of its merges")
    with open(piece_file, "rb") as f:
        model = f.read()
    return TokenizerPair(ranks, model, hashlib.sha256(repr(sorted(ranks.items())).encode() + model).hexdigest())


class Aligner:
    """Encodes texts with both vocabularies and aligns whole batches with array steps."""

    def __init__(self, pair: TokenizerPair):
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=pair.ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.model)
        self.bytes_a = [b""] * (max(pair.ranks.values()) + 1)
        for token, i in pair.ranks.items():
            self.bytes_a[i] = token
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in pieces]
        self.lengths = [np.array(list(map(len, table)), dtype=np.int64) for table in (self.bytes_a, self.bytes_b)]
        size = max(len(self.bytes_a), len(self.bytes_b))
        width = len(str(size))
        # Decimal digits of each id, after NUL bytes that are dropped later, and a separator.
        self.digits = np.array([list(str(i).encode().rjust(width, b"\0") + b",") for i in range(size)], dtype=np.uint8)

    def encode_a(self, text: str) -> list[int]:
        """Token ids of A. White space before a word is a unit of its own, up to its last character."""
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            ids += self.a.encode_ordinary(text[start : run.start()]) + self.a.encode_ordinary(run[0][:-1])
            start = run.end() - 1
        return ids + self.a.encode_ordinary(text[start:])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Tokens of both vocabularies; none where they do not spell the text exactly."""
        if not text:
            return [], []
        wanted = (" " + text).encode()
        a, b = self.encode_a(" " + text), self.b.encode(text, num_threads=1)
        spelled = ((self.bytes_a, a), (self.bytes_b, b))
        return (a, b) if all(b"".join(map(t.__getitem__, ids)) == wanted for t, ids in spelled) else ([], [])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple]]:
        """Links as (ids of A, ids of B, text number), and (n_a, n_b, n_groups, digest) of each text.

        All texts are laid end to end, so tokens that end at the same byte are found at once.
        Each link closes a group of tokens, written as ``a1,a2|b1;``.
        """
        coded = [self.encode(t) for t in texts]
        sizes = np.array([(len(a), len(b)) for a, b in coded], dtype=np.int64).reshape(-1, 2)
        a, b = (np.fromiter(chain.from_iterable(c[i] for c in coded), dtype=np.int64, count=sizes[:, i].sum()) for i in (0, 1))
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        at = np.searchsorted(end_b, end_a)
        link_a = np.flatnonzero(end_b[at] == end_a)
        link_b = at[link_a]

        # A token of A stands behind the groups before its own, one of B also behind its group's of A.
        place_a = np.arange(len(a)) + np.repeat(np.r_[0, link_b + 1][: len(link_a)], np.diff(link_a, prepend=-1))
        place_b = np.arange(len(b)) + np.repeat(link_a + 1, np.diff(link_b, prepend=-1))
        signs = np.empty((len(a) + len(b), self.digits.shape[1]), dtype=np.uint8)
        signs[place_a], signs[place_b] = self.digits[a], self.digits[b]
        signs[place_a[link_a], -1], signs[place_b[link_b], -1] = ord("|"), ord(";")
        shown = signs != 0
        written = memoryview(signs[shown].tobytes())
        ends = np.r_[0, np.cumsum(shown.sum(axis=1))][np.cumsum(sizes.sum(axis=1))].tolist()
        digests = [hashlib.sha256(written[s : e - 1]).hexdigest() if e > s else "" for s, e in zip([0, *ends], ends)]

        links = np.diff(np.searchsorted(link_a, np.cumsum(sizes[:, 0])), prepend=0)
        counts = [(int(n_a), int(n_b), int(n), d) for (n_a, n_b), n, d in zip(sizes, links, digests)]
        return a[link_a], b[link_b], np.repeat(np.arange(len(texts)), links), counts


_aligners: dict[str, Aligner] = {}


def _aligner(pair: TokenizerPair) -> Aligner:
    """The encoders of this Python worker, built once."""
    if pair.key not in _aligners:
        _aligners[pair.key] = Aligner(pair)
    return _aligners[pair.key]


def _batch(rows: int, **columns) -> pa.RecordBatch:
    column = lambda f: columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type)
    return pa.RecordBatch.from_arrays([column(f) for f in ALIGNED], schema=ALIGNED)


def _binaries(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.r_[starts, len(data)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data.astype(np.uint8))])


def _bitmaps(block: int, a: np.ndarray, b: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Postings of a block: per token pair the bitmap of its documents, and planes for repeated links.

    Plane 0 has a bit for each document that links the pair. If it does so n times, plane
    k >= 1 has the document's bit where 2^(k-1) is part of n - 1. Only octets with a bit set
    are stored, each with its place, so a rare pair takes two bytes per document.
    """
    octets_per_block = BLOCK_DOCS // 8
    entries, times = np.unique((a << ID_BITS | b) * BLOCK_DOCS + places, return_counts=True)
    planes = [entries]
    while (more := (times - 1) >> (len(planes) - 1)).any():
        planes.append(entries[more & 1 == 1])
    for plane, chosen in enumerate(planes):
        if not len(chosen):
            continue
        octets, first = np.unique(chosen >> 3, return_index=True)
        bits = np.bitwise_or.reduceat((1 << (chosen & 7)).astype(np.uint8), first)
        pairs, starts = np.unique(octets // octets_per_block, return_index=True)
        yield _batch(
            len(pairs),
            block=pa.array(np.full(len(pairs), block)),
            a=pa.array(pairs >> ID_BITS),
            b=pa.array(pairs & ((1 << ID_BITS) - 1)),
            plane=pa.array(np.full(len(pairs), plane)),
            octets=_binaries(octets % octets_per_block, starts),
            bits=_binaries(bits, starts),
        )


def align(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """The aligned documents and their inverted index, as one stored table.

    Rows with ``place`` are documents: ``block`` and ``place`` number them, ``n_a``, ``n_b``
    and ``n_groups`` count tokens and groups, ``groups_sha256`` digests the groups. The other
    rows are the postings of a token pair (``a``, ``b``) in a block, see ``_bitmaps``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(pair), TaskContext.get().partitionId() << 32
        links, used, n_links = [], 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            yield from _bitmaps(block, *(np.concatenate(part) for part in zip(*links)))

        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            start = 0
            while start < len(texts):
                end, chars = start, 0
                while end < len(texts) and chars < BATCH_CHARS and used + end - start < BLOCK_DOCS:
                    chars += len(texts[end] or "")
                    end += 1
                a, b, number, counts = aligner.align(texts[start:end])
                columns = [pa.array(c) for c in zip(*counts)]
                yield _batch(
                    end - start, block=pa.array([block] * (end - start)), place=pa.array(range(used, used + end - start)),
                    doc_id=pa.array(ids[start:end], pa.int64()), **dict(zip(("n_a", "n_b", "n_groups", "groups_sha256"), columns)),
                )
                links.append((a, b, number + used))
                used, n_links, start = used + end - start, n_links + len(a), end
                if used == BLOCK_DOCS or n_links >= BLOCK_LINKS:
                    yield from close()
                    links, used, n_links, block = [], 0, 0, block + 1
        if links:
            yield from close()

    return stored(docs.select("doc_id", "text").mapInArrow(run, ALIGNED_TYPES), "aligned")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, links) of each token pair, from the bits set in its bitmaps.

    Blocks hold different documents, so the bits of a pair's joined bitmap are those of its parts.
    """
    times = F.when(F.col("plane") == 0, 1).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("plane") - 1))
    found = F.bitmap_count("bits")
    return aligned.filter("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, found)).alias("documents"), F.sum(found * times).alias("links")
    )


def _return_scores(postings: pd.DataFrame) -> pd.DataFrame:
    """Sum over a block's postings what each pair gives to the documents in its bitmaps."""
    octets, bits = (np.frombuffer(b"".join(postings[c]), dtype=np.uint8) for c in ("octets", "bits"))
    row, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
    places = octets[row].astype(np.int64) * 8 + bit
    source = np.repeat(np.arange(len(postings)), postings["bits"].map(len))[row]
    times = 1 << np.maximum(postings["plane"].to_numpy(dtype=np.int64) - 1, 0)
    best = np.zeros(BLOCK_DOCS, dtype=np.int64)
    total = np.zeros(BLOCK_DOCS, dtype=np.int64)
    np.add.at(best, places, (postings["best"].to_numpy() * times)[source])
    np.add.at(total, places, (postings["links"].to_numpy() * times)[source])
    held = np.unique(places)
    return pd.DataFrame({"block": postings["block"].iloc[0], "place": held, "n_best": best[held], "count_sum": total[held]})


def alignment_scores(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How the two tokenizations of each document correspond, and how usual its links are.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups`` between common token ends, ``n_links``
    of tokens that end together, ``n_best`` of them that are the most frequent ones of their
    token of B in all documents (ties included), ``count_sum`` of the links' frequencies, and
    ``groups_sha256``. Null and empty texts, and texts that a vocabulary cannot spell exactly,
    have zeros and an empty digest.

    Frequencies come from an inverted index of document bitmaps per token pair, and go back
    to the documents along the same bitmaps, a block of at most 2,048 documents per group.
    """
    aligned = align(docs, pair)
    counts = stored(link_counts(aligned), "links")
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    scored = counts.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))
    returned = (
        aligned.filter("a is not null").select("block", "a", "b", "plane", "octets", "bits").join(scored, ["a", "b"])
        .select("block", "plane", "octets", "bits", "links", "best")
        .groupBy("block").applyInPandas(_return_scores, "block long, place int, n_best long, count_sum long")
    )
    return aligned.filter("place is not null").join(returned, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
    )
