"""Near-duplicate documents by HyperMinHash, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.shingles import (
    MANTISSA_BITS,
    REGISTERS,
    band_keys,
    registers,
    shingle_hashes,
)
from emporium.llm.store import stored
from emporium.operators.prefilter import possible_matches, with_possible_match

SIMILARITY_PERCENT = 85
# Texts whose signatures are handed on together.
ROWS_AT_ONCE = 500
# Documents that are compared with each other at once; larger groups are dealt into blocks.
BLOCK_DOCS = 256
# Two unrelated registers agree about this often: same leading zeros and same fraction.
CHANCE_MATCH = 0.34 / 2**MANTISSA_BITS
# Standard deviations an estimate may lie below the threshold before a pair is passed over.
ESTIMATE_MARGIN = 5.0


def _signature(text: str | None) -> tuple:
    found = shingle_hashes(text)
    if not len(found):
        return 0, None, None, None
    regs = registers(found)
    mark = np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(found * found)])
    return len(found), mark.tobytes(), regs.tobytes(), band_keys(regs).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, fingerprint, registers, bands) of each document with words."""
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                signed = zip(*[_signature(text.as_py()) for text in rows.column("text")])
                columns = [pa.array(values, kind) for values, kind in zip(signed, kinds)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *columns], names=["doc_id", "n_shingles", "fingerprint", "registers", "bands"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, fingerprint binary, registers binary, bands array<long>"
    )


def _roots(ids: np.ndarray, alike: Callable[[int], np.ndarray]) -> np.ndarray:
    """The smallest id of each document's component, given who is alike to whom."""
    roots = ids.copy()
    waiting = np.ones(len(ids), dtype=bool)
    for start in np.argsort(ids):
        if not waiting[start]:
            continue
        waiting[start] = False
        queue = [start]
        while queue:
            new = np.flatnonzero(alike(queue.pop()) & waiting)
            waiting[new] = False
            queue.extend(new)
            roots[new] = ids[start]
    return roots


def _estimated(group: pa.Table, percent: int) -> Callable[[int], np.ndarray]:
    """Which documents of a group may be similar enough, judging by their registers."""
    regs = np.frombuffer(b"".join(group["registers"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
    sizes = group["n_shingles"].to_numpy().astype(np.float64)
    wanted = percent / 100

    def alike(i: int) -> np.ndarray:
        same = (regs == regs[i]).mean(axis=1)
        jaccard = (same - CHANCE_MATCH) / (1 - CHANCE_MATCH)
        spread = np.sqrt(wanted * (1 - wanted) * (1 / REGISTERS + 2 / np.minimum(sizes, sizes[i])))
        possible = np.minimum(sizes, sizes[i]) * 100 >= percent * np.maximum(sizes, sizes[i])
        return possible & (jaccard >= wanted - ESTIMATE_MARGIN * spread)

    return alike


def _confirmed(group: pa.Table, percent: int) -> Callable[[int], np.ndarray]:
    """Which documents of a group are similar enough by their full shingle sets."""
    sets = [shingle_hashes(text.as_py()) for text in group["text"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.zeros(len(values), dtype=bool)

    def alike(i: int) -> np.ndarray:
        own = codes[starts[i] : starts[i] + sizes[i]]
        member[own] = True
        shared = np.add.reduceat(member[codes], starts, dtype=np.int64)
        member[own] = False
        return 100 * shared >= percent * (sizes + sizes[i] - shared)

    return alike


def _compare(dealt: DataFrame, judge: Callable, percent: int) -> DataFrame:
    """Compare the documents of each (group_id, left_block, block) in a task of their own."""

    def roots(group: pa.Table) -> pa.Table:
        ids, places = np.unique(group["doc_id"].to_numpy(), return_index=True)
        if len(ids) < len(group):
            group = group.take(places)
        else:
            ids = group["doc_id"].to_numpy()
        found = pa.array(_roots(ids, judge(group, percent)))
        return group.select(["group_id", "group_size", "first_id", "doc_id"]).append_column("root", found)

    keys = ["group_id", "left_block", "block"]
    # Comparing costs far more than the rows' bytes suggest, so small partitions stay apart.
    partitions = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        dealt.repartition(partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(roots, "group_id long, group_size long, first_id long, doc_id long, root long")
    )


def _with_details(members: DataFrame, details: DataFrame) -> DataFrame:
    """``members`` joined to ``details`` by ``doc_id``.

    Most documents are in none of the groups, so their texts or registers are left out before the join moves any.
    """
    return members.join(possible_matches(details, members, "doc_id"), "doc_id")


def _links_in_groups(members: DataFrame, details: DataFrame, judge: Callable, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of a group that are alike.

    ``members`` is a stored table of ``group_id``, ``group_size``, ``first_id`` (the group's smallest
    doc_id) and ``doc_id``. ``details`` has what ``judge`` looks at, by ``doc_id``. Large groups are dealt into blocks, each with the
    group's first document. What a block connects to that document is in one component
    already; only the documents left over then meet all other blocks.
    """
    blocks = F.ceil(F.col("group_size") / BLOCK_DOCS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    is_first = F.col("doc_id") == F.col("first_id")
    # Documents in no group are passed over once, however many groups are looked at again.
    grouped = stored(possible_matches(details, members, "doc_id"), "grouped")
    dealt = members.join(grouped, "doc_id").withColumn("left_block", F.lit(0)).withColumn(
        "block", F.explode(F.when(is_first, every(blocks)).otherwise(F.array(own)))
    )
    near = stored(_compare(dealt, judge, percent), "compared")
    links = lambda found: found.filter("root <> doc_id").select(F.col("doc_id").alias("a"), F.col("root").alias("b"))

    left = near.filter((F.col("group_size") > BLOCK_DOCS) & (F.col("root") != F.col("first_id"))).select("group_id", "doc_id")
    if left.isEmpty():
        return links(near)
    left_blocks = F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("left_blocks")
    # Few groups are left as a rule, so they are chosen before registers or texts are joined.
    chosen = stored(members.join(left.groupBy("group_id").agg(left_blocks), "group_id"), "open-groups")
    open_groups = _with_details(chosen, grouped)
    others = open_groups.withColumn("left_block", F.explode(every(F.col("left_blocks")))).withColumn("block", own)
    waiting = (
        open_groups.join(left, ["group_id", "doc_id"], "left_semi")
        .withColumn("left_block", F.pmod(F.xxhash64("doc_id"), F.col("left_blocks")).cast("int"))
        .withColumn("block", F.explode(every(blocks)))
    )
    return links(near).unionByName(links(_compare(others.unionByName(waiting), judge, percent)))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Component of each document under links between near-duplicate texts.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored. Two
    documents are linked if the Jaccard similarity of their 5-word shingle sets is
    ``percent`` or more. Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable over links) and ``kept`` (true for that document alone). Documents without
    words, null text included, are linked with nothing and kept.

    Documents with equal sets are first reduced to one. Documents that share a band of
    registers are compared by their registers, those groups are narrowed to components
    of estimated similarity, and only there are whole texts read again and compared.
    """
    signed = stored(signatures(docs), "signatures")
    with_words = signed.filter("n_shingles > 0")
    classes = with_words.groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = with_words.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = stored(firsts.select("doc_id", F.posexplode("bands").alias("band", "key")), "bands")
    size, first = F.count("*").alias("group_size"), F.min("doc_id").alias("first_id")
    shared = banded.groupBy("band", "key").agg(size, first).filter("group_size > 1")
    shared = stored(shared, "shared-bands")
    # Most bands stand alone, so they are left out before the join.
    possible = with_possible_match(banded, shared, "key", "possible").filter("possible").drop("possible")
    placed = possible.join(shared, ["band", "key"]).withColumn("group_id", F.xxhash64("band", "key"))
    candidates = stored(placed.select("doc_id", "group_id", "group_size", "first_id"), "candidates")
    estimates = with_words.select("doc_id", "n_shingles", "registers")
    nearby = connected_components(_links_in_groups(candidates, estimates, _estimated, percent)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("group_id"), F.col("component").alias("first_id")
    )
    members = stored(nearby.join(nearby.groupBy("group_id").agg(size), "group_id"), "nearby")
    linked = connected_components(_links_in_groups(members, docs.select("doc_id", "text"), _confirmed, percent))

    firsts_of = classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "fingerprint")
        .join(firsts_of, ["fingerprint", "n_shingles"], "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller doc_id.

    Every column is returned as it came. Rows without a ``doc_id`` stay.
    """
    labels = near_duplicates(docs.filter("doc_id is not null"), percent)
    dropped = stored(labels.filter(~F.col("kept")).select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
