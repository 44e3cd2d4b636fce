"""Personal data: patterns, and terms that give away whom a document is about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.store import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
KINDS = ["email", "ip", "card", "phone"]
# Possessive runs that start where a run starts keep matching linear in the text. After
# a match (\G) a new one may start inside the run that the last one broke off.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SMALL_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
# A term must share this many documents with a protected value, and this share of all
# documents that have the term must be among them.
MIN_DOCUMENTS = 2
GENERALISE_SHARE = 0.5
REMOVE_SHARE = 0.9
# Bits that a term must tell about a value: how much more often its documents have the value than any
# document does. What stands beside a value that everyone shares tells nothing.
MIN_INFORMATION = 1.0
# Texts are searched in pieces of at least this many characters that end with a word.
PIECE_CHARS = 200
# Size of the filter that spares most words the join with the telling terms.
FILTER_LONGS = 1 << 17


def _spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("at"),
            F.array_append(
                acc["spans"],
                F.struct(
                    (acc["at"] + F.char_length(x["gap"])).alias("start"),
                    (acc["at"] + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("end"),
                    x["value"].alias("value"),
                ),
            ).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(F.size(found) > 0, placed).otherwise(F.array())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' check sum is a multiple of ten."""
    digits = F.reverse(_digits(value))
    each = F.transform(F.sequence(F.lit(1), F.char_length(digits)), lambda i: F.substr(digits, i, F.lit(1)).cast("int"))
    weighed = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _length_within(value: Column, least: int, most: int) -> Column:
    return F.char_length(_digits(value)).between(least, most)


def pattern_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone): arrays of (start, end, value) found in each text."""
    text = F.coalesce("text", F.lit(""))
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(_SMALL_PARTS),
        "card": lambda s: F.when(_length_within(s["value"], 13, 19), _luhn(s["value"])).otherwise(False),
        "phone": lambda s: _length_within(s["value"], 9, 15),
    }
    must_have = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    return docs.select(
        "doc_id",
        text.alias("text"),
        *[
            F.when(F.contains(text, F.lit(must_have[k])), F.filter(_spans(text, _PATTERNS[k]), checks[k]))
            .otherwise(F.array())
            .alias(k)
            for k in KINDS
        ],
    )


def _pieces(text: Column) -> Column:
    """The text in pieces that never cut a word, as (start, end, value)."""
    return _spans(text, rf"(?s).{{1,{PIECE_CHARS}}}[^\x20\x09-\x0D]*+")


def _placed_terms(piece: Column) -> Column:
    """Words of a piece as (start, end, term), the term bare of punctuation."""
    words = F.split(piece["value"], r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.aggregate(
        words,
        F.struct(piece["start"].alias("at"), F.array().cast("array<struct<start:int,end:int,term:string>>").alias("terms")),
        lambda acc, w: F.struct(
            (acc["at"] + F.char_length(w)).alias("at"),
            F.array_append(
                acc["terms"],
                F.struct(
                    acc["at"].alias("start"),
                    (acc["at"] + F.char_length(F.rtrim(w, F.lit(" \t\n\x0b\f\r")))).alias("end"),
                    _term(w).alias("term"),
                ),
            ).alias("terms"),
        ),
        lambda acc: F.filter(acc["terms"], lambda t: t["term"] != ""),
    )


def _apart(terms: Column, spans: Column) -> Column:
    """Terms that touch none of the spans."""
    return F.filter(terms, lambda t: ~F.exists(spans, lambda o: (o["start"] < t["end"]) & (t["start"] < o["end"])))


def _term(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), r"[^\p{L}\p{N}]+", "")


def find_spans(docs: DataFrame) -> DataFrame:
    """Every span of personal data in each text.

    Takes ``doc_id`` (unique) and ``text``; null text has no spans. Returns ``doc_id``,
    the arrays ``email``, ``ip``, ``card`` and ``phone`` of (start, end, value), and
    ``term``, an array of (start, end, term, share). Offsets count code points and the
    end is exclusive.

    Terms come from the whole corpus. For each protected value, the words of its documents
    are counted over documents, and compared with how many documents have the word at all.
    A word that mostly appears in documents with one value, which few others have, tells a reader who is meant even
    when the value itself is masked, so all its places in all texts become spans. Words
    that touch a value's own span are left out.
    """
    found = stored(_with_terms(pattern_spans(docs)), "personal-spans")
    telling = stored(_telling_terms(docs, found), "telling-terms")
    terms = F.array_distinct(F.transform(F.split("piece.value", WHITE_SPACE), _term))
    # Only words that are telling terms get their places worked out.
    placed = (
        docs.select("doc_id", F.explode(_pieces(F.coalesce("text", F.lit("")))).alias("piece"))
        .select("doc_id", "piece", F.explode(terms).alias("term"))
        .filter(_may_be_in(telling))
        .join(telling, "term")
        .select("doc_id", "share", F.explode(F.filter(_placed_terms(F.col("piece")), lambda t: t["term"] == F.col("term"))).alias("t"))
        .select("doc_id", "t.*", "share")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "term", "share"))).alias("term"))
    )
    everything = F.concat(*[F.col(k) for k in KINDS])
    return (
        found.drop("values", "terms")
        .join(placed, "doc_id", "left")
        .withColumn("term", F.coalesce(_apart(F.col("term"), everything), F.array().cast(placed.schema["term"].dataType)))
    )


def _with_terms(spans: DataFrame) -> DataFrame:
    """Adds each document's distinct values and, where it has any, its distinct terms outside them."""
    everything = F.concat(*[F.col(k) for k in KINDS])

    def terms(piece: Column) -> Column:
        within = F.filter("everything", lambda o: (o["start"] < piece["end"]) & (piece["start"] < o["end"]))
        return F.transform(_apart(_placed_terms(piece), within), lambda t: t["term"])

    return (
        spans.withColumn("everything", everything)
        .withColumn("values", F.array_distinct(F.transform("everything", lambda s: F.lower(s["value"]))))
        .withColumn(
            "terms",
            F.when(
                F.size("everything") > 0, F.array_distinct(F.flatten(F.transform(_pieces(F.col("text")), terms)))
            ).otherwise(F.array().cast("array<string>")),
        )
        .drop("text", "everything")
    )


def _telling_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(term, share): terms over the threshold, with their largest share for any value.

    Values that stand in exactly the same documents share all their counts, so they are
    counted as one, known by two hashes of the set of documents.
    """
    holding = found.select("doc_id", F.explode("values").alias("value"))
    in_docs = F.struct(
        F.bit_xor(F.xxhash64("doc_id")).alias("a"), F.bit_xor(F.xxhash64(F.lit("set"), "doc_id")).alias("b"), F.count("*").alias("n")
    )
    shared = stored(
        holding.groupBy("value").agg(F.count("*").alias("n"), in_docs.alias("subject")).filter(F.col("n") >= MIN_DOCUMENTS),
        "shared-values",
    )
    subjects = holding.join(shared, "value").groupBy("doc_id").agg(F.collect_set("subject").alias("subjects"))
    together = (
        found.select("doc_id", "terms")
        .join(subjects, "doc_id")
        .select("terms", F.explode("subjects").alias("subject"))
        .select("subject", F.explode("terms").alias("term"))
        .groupBy("subject", "term")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= MIN_DOCUMENTS)
    )
    # The largest share; among equals, the rarest value.
    strongest = F.max(F.struct("together", (-F.col("subject.n")).alias("rarity")))
    likely = stored(together.groupBy("term").agg(strongest.alias("best")).select("term", "best.*"), "likely-terms")
    words = F.split(F.coalesce("text", F.lit("")), WHITE_SPACE)
    # Counted before the join, so that each task sends a word once, not once a document.
    holders = (
        docs.select("doc_id", F.explode(F.array_distinct(F.transform(words, _term))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("holders"))
    )
    share = F.col("together") / F.col("holders")
    information = F.log2(share * F.lit(float(docs.count())) / -F.col("rarity"))
    return (
        likely.join(holders, "term")
        .filter((share >= GENERALISE_SHARE) & (information >= MIN_INFORMATION))
        .select("term", share.alias("share"))
    )


def _may_be_in(terms: DataFrame) -> Column:
    """False only for a ``term`` that is not in the table; the few others that pass fall out in the join."""
    at = F.pmod(F.xxhash64("term"), F.lit(64 * FILTER_LONGS))
    slot, bit = F.shiftright(at, 6).cast("int"), (at % 64).cast("int")
    bits = terms.groupBy(slot.cast("long").alias("id")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    )
    every = terms.sparkSession.range(FILTER_LONGS).join(bits, "id", "left")
    listed = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    table = every.agg(listed.alias("all")).select(F.transform("all", lambda x: x["bits"]))
    return F.bit_get(F.get(table.scalar(), slot), bit) == 1


def sanitise(docs: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """(doc_id, text) with patterns masked by their kind and telling terms generalised or removed.

    Terms of which at least 90 percent of the documents name the same person or account
    are removed; the others become "[TERM]". Where spans overlap, the first counts.
    """
    spans = find_spans(docs) if spans is None else spans
    masked_as = lambda mask: lambda s: F.struct(s["start"], s["end"], F.lit(mask).alias("mask"))
    masks = [F.transform(k, masked_as(f"[{k.upper()}]")) for k in KINDS]
    masks.append(
        F.transform(
            "term",
            lambda s: F.struct(
                s["start"], s["end"], F.when(s["share"] >= REMOVE_SHARE, "").otherwise("[TERM]").alias("mask")
            ),
        )
    )
    kind = "array<struct<start:int,end:int,mask:string>>"
    ordered = F.array_sort(F.concat(*[m.cast(kind) for m in masks]))
    masked = F.aggregate(
        "masks",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(acc["out"], F.substr(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), s["mask"]).alias("out"),
            )
        ),
        lambda acc: F.concat(acc["out"], F.substr(F.col("text"), acc["at"] + 1)),
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(spans.select("doc_id", ordered.alias("masks")), "doc_id")
        .select("doc_id", masked.alias("text"))
    )
