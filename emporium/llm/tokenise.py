"""Encoding texts into vocabulary pieces with the best total score, and decoding them."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.pieces import UNIT, Vocabulary
from emporium.llm.store import stored

# Longer texts are split into parts of this many characters.
PART_CHARS = 1 << 15
# Units that an encoder remembers before it starts to forget those not seen lately.
UNIT_CACHE = 200_000
# Texts whose tokens are handed on together.
ROWS_AT_ONCE = 500
_NEVER = -(1 << 62)


class _Remembered(dict):
    """Token ids of units, as bytes. Those of the generation before are kept while they are in use."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit)
        if ids is None:
            ids = self.encode(unit)
        if len(unit) <= 64:
            if len(self) >= UNIT_CACHE:
                self.older = self.copy()
                self.clear()
            self[unit] = ids
        return ids


class Encoder:
    """Best segmentation of strings under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.steps = self._steps(vocabulary.scores)
        # A piece that scores less than other pieces in its place is in no best segmentation.
        self.steps = self._steps({p: s for p, s in vocabulary.scores.items() if self.forward(p)[0][-1] == s})
        self.units = _Remembered(self._unit)

    @staticmethod
    def _steps(scores: dict[str, int]) -> dict[str, int | None]:
        """Scores of pieces, and None for what only begins a piece, so that a search can stop early."""
        return {p[:n]: None for p in scores for n in range(1, len(p))} | scores

    def forward(self, text: str, start: int = 0) -> tuple[list[int], list[int]]:
        """Best score of text[start:j] for every j, and where the last piece of it begins."""
        step, scores, end = self.steps.get, self.v.scores, len(text) + 1
        best, back = [_NEVER] * end, [start] * end
        best[start] = 0
        for i in range(start, end - 1):
            so_far = best[i]
            for j in range(i + 1, end):
                score = step(text[i:j], _NEVER)
                if score is None:
                    continue
                if score is _NEVER:
                    break
                score += so_far
                if score > best[j]:
                    best[j] = score
                    back[j] = i
            if text[i] not in scores:
                plain = so_far + self.v.byte_score * len(text[i].encode("utf-8", "surrogatepass"))
                if plain > best[i + 1]:
                    best[i + 1], back[i + 1] = plain, i
        return best, back

    def _unit(self, text: str) -> bytes:
        back, j, ids = self.forward(text)[1], len(text), []
        while j:
            i = back[j]
            piece = self.v.ids.get(text[i:j])
            if piece is not None:
                ids.append(piece)
            else:
                ids.extend(self.v.byte_ids[b] for b in reversed(text[i:j].encode("utf-8", "surrogatepass")))
            j = i
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.units.__getitem__, UNIT.findall(text))), dtype=np.int32)

    def score(self, text: str) -> int:
        return sum(self.forward(u)[0][-1] for u in UNIT.findall(text))

    def transfer(self, text: str, first: int, last: int) -> np.ndarray:
        """Best score of text[i:j] for each i up to ``first`` and each of the last ``last`` + 1 ends j.

        Pieces do not reach over the end of a unit. What lies between the first and the
        last such end adds the same to every score and is left out. A text without them
        is scored from each start.
        """
        ends = [m.end() for m in UNIT.finditer(text)]
        inner = [e for e in ends if first <= e <= len(text) - last]
        if inner:
            head = np.array([self.score(text[i : inner[0]]) for i in range(first + 1)])
            tail = np.array([self.score(text[inner[-1] : j]) for j in range(len(text) - last, len(text) + 1)])
            return head[:, None] + tail[None, :]
        rows = [self.forward(text, i)[0][len(text) - last :] for i in range(first + 1)]
        return np.maximum(np.array(rows, dtype=np.int64), _NEVER)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Transfer scores of two neighbouring stretches together. Associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


_ENCODERS: dict[str, Encoder] = {}


def shared_encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all tasks that a worker process runs with a vocabulary."""
    if vocabulary.key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.key] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.key]


def _boundaries(parts: pd.DataFrame, overlap: int) -> pd.DataFrame:
    """Where the best segmentation of one text breaks near the end of each part.

    Every stretch of ``overlap`` + 1 positions has a break, since no piece is longer.
    The best scores up to each part and from each part on meet at the breaks. Every
    segmentation breaks where a unit ends, so a part with such a place is left there instead.
    """
    parts = parts.drop_duplicates("part").sort_values("part")
    matrices = [np.frombuffer(m, dtype=np.int64).reshape(r, -1) for m, r in zip(parts["matrix"], parts["n_starts"])]
    rest = [np.zeros((1, 1), dtype=np.int64)]
    for m in reversed(matrices[1:]):
        rest.append(combine(m, rest[-1]))
    breaks, at = [0], 0
    for part, (m, unit_end) in enumerate(zip(matrices[:-1], parts["unit_end"])):
        at = int((m[at] + rest[-1 - part][:, 0]).argmax())
        breaks.append(unit_end if unit_end else (part + 1) * PART_CHARS - overlap + at)
    return pd.DataFrame({"text_key": parts["text_key"].iloc[0], "breaks": [breaks]})


def _part_breaks(long_texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(text_key, breaks): independent parts that together give the best segmentation."""
    overlap = vocabulary.longest - 1

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            rows = []
            for key, part, final, text in zip(batch["text_key"], batch["part"], batch["final"], batch["text"]):
                first = overlap if part else 0
                m = encoder.transfer(text, first, 0 if final else overlap)
                ends = [e.end() for e in UNIT.finditer(text) if first < e.end() < len(text)]
                unit_end = part * PART_CHARS - first + ends[-1] if ends else 0
                rows.append((key, part, unit_end, len(m), m.astype(np.int64).tobytes()))
            yield pd.DataFrame(rows, columns=["text_key", "part", "unit_end", "n_starts", "matrix"])

    last = F.floor((F.char_length("text") - 1) / PART_CHARS)
    start = F.greatest(F.col("part") * PART_CHARS - overlap, F.lit(0))
    parts = (
        long_texts.select("text_key", "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("part"))
        .select(
            "text_key",
            "part",
            (F.col("part") == F.col("last")).alias("final"),
            F.substr("text", (start + 1).cast("int"), ((F.col("part") + 1) * PART_CHARS - start).cast("int")).alias("text"),
        )
        .mapInPandas(transfers, "text_key binary, part long, unit_end long, n_starts int, matrix binary")
    )
    return parts.groupBy("text_key").applyInPandas(lambda p: _boundaries(p, overlap), "text_key binary, breaks array<long>")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of each text: the segmentation whose pieces have the largest total score.

    Takes ``doc_id`` and ``text``, and returns one row per part: ``doc_id``, ``part``
    (from 0), ``n_parts``, ``tokens`` and ``unchanged``: whether decoding the tokens gave the
    part's text again. Texts of up to 32,768 characters are one part. Null and empty texts
    have one part without tokens. Repeated rows are encoded each.

    Longer texts are split, each part yields the best score between every possible break
    near its start and near its end, and these tables are combined to find the breaks of
    the best segmentation of the whole text. Parts are then encoded on their own, so no
    task needs more than one part. Their tokens in order are those of the whole text; only
    within a word of over 32,768 characters may they be those of an equally good segmentation.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > PART_CHARS
    keyed = texts.filter(is_long).withColumn("text_key", F.unhex(F.sha2("text", 256)))
    breaks = stored(_part_breaks(keyed.select("text_key", "text"), vocabulary), "breaks")
    whole = F.char_length("text").cast("long")
    split = (
        keyed.join(breaks, "text_key")
        .select("doc_id", "text", F.size("breaks").alias("n_parts"), F.array_append("breaks", whole).alias("breaks"))
        .select("doc_id", "text", "n_parts", "breaks", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"))
        .withColumn("start", F.get("breaks", F.col("part")))
        .withColumn("length", F.get("breaks", F.col("part") + 1) - F.col("start"))
        .select(
            "doc_id",
            "part",
            "n_parts",
            F.substr("text", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("text"),
        )
    )
    parts = texts.filter(~is_long).select("doc_id", F.lit(0).alias("part"), F.lit(1).alias("n_parts"), "text").unionByName(split)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, text_of = shared_encoder(vocabulary), decoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                texts = rows.column("text").to_pylist()
                ids = [encoder.encode(t) for t in texts]
                unchanged = pa.array([text_of(i.tolist()) == t for i, t in zip(ids, texts)])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                names = ["doc_id", "part", "n_parts"]
                columns = [*[rows.column(c) for c in names], lists, unchanged]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "tokens", "unchanged"])

    return parts.mapInArrow(tokens, "doc_id long, part int, n_parts int, tokens array<int>, unchanged boolean")


def decoder(vocabulary: Vocabulary) -> Callable[[Iterable[int]], str]:
    """A function from token ids to their text."""
    table = {i: p.encode("utf-8") for p, i in vocabulary.ids.items()}
    table |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    return lambda ids: b"".join(map(table.__getitem__, ids)).decode("utf-8", "surrogatepass")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The texts of ``encode``'s rows, with ``text`` in place of ``tokens``.

    The parts of a text, joined in order, are exactly the text that was encoded.
    """

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_of = decoder(vocabulary)
        for batch in batches:
            yield batch[["doc_id", "part", "n_parts"]].assign(text=[text_of(ids) for ids in batch["tokens"]])

    return encoded.mapInPandas(texts, "doc_id long, part int, n_parts int, text string")
