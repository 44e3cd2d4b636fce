"""Collocations: phrases whose words occur together more often than on their own."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.shingles import mix
from emporium.llm.store import stored
from emporium.llm.tries import ROOT, Trie, build

LONGEST = 3
MIN_COUNT = 10
TOP = 2000
# A phrase goes when a longer one that holds it has at least this share of its occurrences.
COVERED_PERCENT = 50
# Words of one language that are stored and searched together. Larger shards save rows, smaller ones memory.
SHARD_WORDS = 250_000
# The most frequent phrases, which each task adds up in a trie. It bounds memory, not what is counted.
TRIE_PHRASES = 200_000
# Size of the table that tells phrases which may be frequent. It never misses one.
FILTER_BITS = 1 << 26
# Bits for a position beside the number of its shard, and for a shard's number in its task.
POSITION_BITS, NUMBER_BITS = 31, 12
# Rows that a task hands to Spark at once.
BATCH_ROWS = 25_000

# A-Z in lower case, tabs as spaces, and every character that ends a piece as a comma.
_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz ,,,,,,,,,"
)
BREAK = b","
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def shards(docs: DataFrame) -> DataFrame:
    """Texts as word numbers, SHARD_WORDS words of one language per row.

    ``shard`` numbers the rows. ``words`` lists a row's distinct words and ``codes`` their 64-bit codes, which differ
    between languages. ``text`` has the words' numbers as 32-bit integers, with 0 for the end of a piece, and
    ``n_words`` counts words.
    """

    def close(shard: int, lang: str, words: dict[bytes, int], parts: list[np.ndarray]) -> pa.RecordBatch:
        ids, seed = np.concatenate(parts), xxhash.xxh3_64_intdigest(lang.encode())
        codes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), dtype=np.uint64, count=len(words))
        return pa.RecordBatch.from_pydict(
            {
                "shard": [shard],
                "lang": [lang],
                "words": pa.array([list(words)], pa.list_(pa.binary())),
                "codes": [codes.tobytes()],
                "text": [ids.tobytes()],
                "n_words": [int((ids != 0).sum())],
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shards: dict[str, tuple[dict, list]] = {}
        filled: dict[str, int] = defaultdict(int)
        shard = TaskContext.get().partitionId() << NUMBER_BITS
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                lang, text = lang.as_py(), text.as_py()
                if not text:
                    continue
                if lang not in open_shards:
                    words = defaultdict()
                    words.default_factory = words.__len__
                    open_shards[lang] = (words, [])
                    words[BREAK]
                words, parts = open_shards[lang]
                tokens = text.encode().translate(_TABLE).replace(b",", b" , ").split()
                parts.append(np.fromiter(map(words.__getitem__, [*tokens, BREAK]), dtype=np.int32, count=len(tokens) + 1))
                filled[lang] += len(tokens)
                if filled[lang] >= SHARD_WORDS:
                    yield close(shard, lang, *open_shards.pop(lang))
                    filled[lang], shard = 0, shard + 1
        for shard, (lang, (words, parts)) in enumerate(open_shards.items(), shard):
            yield close(shard, lang, words, parts)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    schema = "shard long, lang string, words array<binary>, codes binary, text binary, n_words long"
    return stored(texts.mapInArrow(run, schema), "shards")


def _numbers(batch: pa.RecordBatch, column: str, row: int, dtype: type) -> np.ndarray:
    return np.frombuffer(batch.column(column)[row].as_py(), dtype=dtype)


def _windows(codes: np.ndarray, text: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and codes of the windows of 1, 2, ... words that may be frequent, like all their shorter parts.

    With n filters given, goes up to n + 1 words; the last windows are unfiltered.
    """
    codes = codes[text]
    alive, window = text != 0, codes
    for length in range(1, LONGEST + 1):
        starts = np.flatnonzero(alive)
        found = window[starts]
        if length <= len(filters):
            slots = (found % np.uint64(FILTER_BITS)).astype(np.int64)
            held = filters[length - 1][slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
            alive[starts[~held]] = False
            starts, found = starts[held], found[held]
        yield starts, found
        if length > len(filters) or length == LONGEST:
            return
        alive = alive[:-1] & alive[1:]
        window = mix(window[:-1] * _NEXT + codes[length:])


def _frequent_codes(texts: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """Codes of the windows, one word longer than the filters, that occur often enough.

    ``n`` is how often. ``place`` says where one of them stands: its shard and its position there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch.column("shard").to_pylist()):
                *_, (starts, codes) = _windows(_numbers(batch, "codes", i, np.uint64), _numbers(batch, "text", i, np.int32), filters)
                codes, first, times = np.unique(codes, return_index=True, return_counts=True)
                columns = codes.view(np.int64), times, shard << POSITION_BITS | starts[first]
                for k in range(0, len(codes), BATCH_ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array(c[k : k + BATCH_ROWS]) for c in columns], ["code", "n", "place"])

    # Most windows are rare, so adding up before the shuffle would only fill memory. A frequent one
    # comes once per shard.
    found = texts.select("shard", "codes", "text").mapInArrow(count, "code long, n long, place long").repartition("code")
    counts = found.groupBy("code").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
    return stored(counts.filter(F.col("n") >= MIN_COUNT), "codes")


def _filter_of(codes: DataFrame) -> np.ndarray:
    """The bits that ``codes`` set in a table of fixed size, whatever their number."""
    # Codes are unsigned; a power of two divides them alike when they are read as signed.
    slot = F.pmod("code", F.lit(FILTER_BITS)) + 1
    pages = codes.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for page, bits in pages.toLocalIterator():
        table[(page - 1) * len(bits) : page * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return table


def candidates(texts: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Phrases of one to three words that may be frequent, level by level: a phrase only if all its parts are.

    Returns ``length``, ``n`` and one ``place`` of each, and a filter per length that lets all of them pass.
    Windows are compared by 64-bit codes, so ``n`` may count a few others too.
    """
    filters, found = [], None
    for length in range(1, LONGEST + 1):
        codes = _frequent_codes(texts, filters)
        filters.append(_filter_of(codes))
        level = codes.select("place", "n", F.lit(length).alias("length"))
        found = level if found is None else found.unionByName(level)
    return found, filters


def most_frequent(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The words (``phrase``) and ``lang`` of the most frequent candidates, TRIE_PHRASES or somewhat fewer."""
    total = found.count()
    if total > TRIE_PHRASES:
        least = found.agg(F.percentile_approx("n", 1 - TRIE_PHRASES / total, 10_000)).first()[0]
        found = found.filter(F.col("n") > least)
    position = F.col("place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    wanted = found.groupBy(F.shiftright("place", POSITION_BITS).alias("shard")).agg(
        F.collect_list(F.struct(position.alias("start"), "length")).alias("spans")
    )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                words, text = batch.column("words")[i].values, _numbers(batch, "text", i, np.int32)
                starts, lengths = (c.to_numpy() for c in batch.column("spans")[i].values.flatten())
                for length in range(1, LONGEST + 1):
                    phrases = _spelled(words, text, starts[lengths == length], length)
                    for k in range(0, len(phrases), BATCH_ROWS):
                        part = phrases[k : k + BATCH_ROWS]
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), part], ["lang", "phrase"])

    return texts.select("shard", "lang", "words", "text").join(wanted, "shard").mapInArrow(spell, "lang string, phrase string")


def _spelled(words: pa.Array, text: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    """The windows of ``length`` words at ``starts``, joined by spaces."""
    columns = [words.take(pa.array(text[starts + k])) for k in range(length)]
    return pc.binary_join_element_wise(*columns, b" ").cast(pa.string())


def _distinct(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each different window of ``length`` words at ``starts``, and how often it occurs there."""
    key, n_words = text[starts].astype(np.int64), int(text.max(initial=0)) + 1
    for k in range(1, length):
        if k > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * n_words + text[starts + k]
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    return starts[first], times


def _trie_of(phrases: DataFrame) -> tuple[Trie, pa.Table]:
    """A trie of phrases that start with their language, and the phrases in its order."""
    table = phrases.toArrow().combine_chunks()
    names: dict[bytes, int] = {}
    paths = np.zeros((len(table), LONGEST + 1), dtype=np.int32)
    for row, (lang, phrase) in enumerate(zip(table["lang"].to_pylist(), table["phrase"].to_pylist())):
        for k, name in enumerate([_language(lang), *phrase.encode().split(b" ")]):
            paths[row, k] = names.setdefault(name, len(names) + 1)
    return build(list(names), paths), table


def _language(lang: str) -> bytes:
    """The first symbol of a language's phrases; no word holds a tab."""
    return b"\t" + lang.encode()


def count_phrases(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase with MIN_COUNT occurrences in the texts of its language.

    One pass over the texts counts them all. The most frequent phrases stand in a trie, which each task follows from
    every word of its texts at once, so that it sends one sum for each of them. The others are sent as they are found.
    """
    found, filters = candidates(texts)
    shared = texts.sparkSession.sparkContext.broadcast((*_trie_of(most_frequent(texts, found)), filters))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known, filters = shared.value
        total = np.zeros(trie.size, dtype=np.int64)
        for batch in batches:
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                words, text = batch.column("words")[i].values, _numbers(batch, "text", i, np.int32)
                symbols = trie.symbols([b"", *words[1:].to_numpy(zero_copy_only=False)])
                states = np.repeat(trie.advance(np.array([ROOT]), trie.symbols([_language(lang)])), len(text))
                for length, (starts, _) in enumerate(_windows(_numbers(batch, "codes", i, np.uint64), text, filters), 1):
                    # Every text ends with a break, so a window never reaches over its end.
                    reached = trie.advance(states[starts], symbols[text[starts + length - 1]])
                    states[starts] = reached
                    phrase = trie.phrase[reached]
                    total += np.bincount(phrase[phrase >= 0], minlength=trie.size)
                    places, times = _distinct(text, starts[phrase < 0], length)
                    for k in range(0, len(places), BATCH_ROWS):
                        part = _spelled(words, text, places[k : k + BATCH_ROWS], length)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(part), pa.string()), part, pa.array(times[k : k + BATCH_ROWS])], ["lang", "phrase", "n"]
                        )
        seen = np.flatnonzero(total)
        for k in range(0, len(seen), BATCH_ROWS):
            part = seen[k : k + BATCH_ROWS]
            yield from known.take(part).append_column("n", pa.array(total[part])).combine_chunks().to_batches()

    # Adding up before the shuffle would save little, as above.
    counts = texts.select("lang", "words", "codes", "text").mapInArrow(count, "lang string, phrase string, n long")
    counts = counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= MIN_COUNT).withColumn("phrase", F.split("phrase", " "))


def collocations(docs: DataFrame) -> DataFrame:
    """The strongest phrases of two or three words in each language.

    Takes ``lang`` and ``text``; other columns are ignored. A null language counts as
    ``und``; null and empty texts hold no words, and repeated rows count each time.
    Phrases do not reach over punctuation or line ends. ``score`` is a million times
    a^2 / (l r), where the phrase occurs ``a`` times and its two parts ``l`` and ``r`` times
    at the cut that gives the lowest score. Phrases that mostly occur inside a longer one
    are left out. Returns the first 2,000 per language with their ``rank``, and ``n``, the
    words of the language. Ties go to the more frequent phrase, then to the smaller text.
    """
    texts = shards(docs)
    counted = stored(count_phrases(texts), "phrase-counts")
    several = counted.filter(F.size("phrase") > 1).withColumnRenamed("n", "a")
    part = lambda name: counted.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = (
        several.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
        .withColumn("l_part", F.slice("phrase", F.lit(1), F.col("k")))
        .withColumn("r_part", F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")))
        .join(part("l"), ["lang", "l_part"])
        .join(part("r"), ["lang", "r_part"])
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", (wide("a") * wide("a")) * F.lit(1_000_000).cast("decimal(7,0)"), wide("l") * wide("r"))
    scored = cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    inner = several.filter(F.size("phrase") == LONGEST).select(
        "lang", F.explode(F.array(F.slice("phrase", 1, 2), F.slice("phrase", 2, 2))).alias("phrase"), F.col("a").alias("longer")
    )
    covering = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(covering, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * COVERED_PERCENT, F.lit(True))
    )
    named = own.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)
    words = texts.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
