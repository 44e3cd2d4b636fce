"""Fixity audit of web archives: Merkle trees over offset ranges of two replicas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.store import stored

RANGE_BYTES = 1 << 18
FANOUT = 16


def warc_record(url: Column, record_id: Column, payload: Column) -> Column:
    """Bytes of a WARC resource record with its closing blank lines."""
    body = F.encode(F.coalesce(payload, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, record_id, offset, length, hash) of each record.

    Takes ``archive`` (the file's name), ``sequence`` (a number by which its records are
    ordered) and ``record`` (its bytes; null counts as none). The id is the one in the
    record's header, or the sequence where it has none. Only these columns are shuffled.
    """
    header = F.substring_index(F.decode("record", "ISO-8859-1"), "\r\n\r\n", 1)
    named = F.nullif(F.regexp_extract(header, r"(?im)^WARC-Record-ID:[ \t]*(\S+)", 1), F.lit(""))
    hashed = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"),
        "sequence",
        F.coalesce(named, F.col("sequence").cast("string"), F.lit("")).alias("record_id"),
        F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("length"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"),
    )
    before = Window.partitionBy("archive").orderBy("sequence", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select(
        "archive", "record_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "hash"
    )


def _node_hash(*parts: str) -> Column:
    """Hash of a node's parts in their order."""
    children = F.sort_array(F.collect_list(F.struct(*parts)))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", *[c[p] for p in parts])), ","), 256)


def merkle_levels(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Nodes (archive, node, hash) by level: ranges of offsets first, one root per archive last."""
    node = F.floor(F.col("offset") / RANGE_BYTES).alias("node")
    levels = [leaves.groupBy("archive", node).agg(_node_hash("offset", "length", "hash", "record_id").alias("hash"))]
    for _ in range(depth):
        parent = F.floor(F.col("node") / FANOUT).alias("parent")
        above = levels[-1].groupBy("archive", parent).agg(_node_hash("node", "hash").alias("hash"))
        levels.append(above.withColumnRenamed("parent", "node"))
    return levels


def _unequal(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ or that only one side has, with both hashes."""
    joined = a.withColumnRenamed("hash", "hash_a").join(b.withColumnRenamed("hash", "hash_b"), keys, "full")
    return joined.filter(~F.col("hash_a").eqNullSafe(F.col("hash_b")))


def _numbered(records: DataFrame, *keys: str) -> DataFrame:
    """Records with ``copy``, their number among those of an archive with the same ``keys``."""
    same = Window.partitionBy("archive", *keys).orderBy("offset", "hash")
    return records.withColumn("copy", F.row_number().over(same))


def _damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records without an intact counterpart, each beside what the other side has under its id."""
    a, b = (_numbered(x, "record_id", "hash") for x in (original, replica))
    intact = ["archive", "record_id", "hash", "copy"]
    left, right = (
        _numbered(x.join(y.select(intact), intact, "left_anti").drop("copy"), "record_id")
        .select("archive", "record_id", "copy", F.col("offset").alias(f"{side}_offset"), F.col("hash").alias(f"{side}_hash"))
        for x, y, side in ((a, b, "original"), (b, a, "replica"))
    )
    return left.join(right, ["archive", "record_id", "copy"], "full").select(
        "archive",
        F.coalesce("original_offset", "replica_offset").alias("offset"),
        "record_id",
        "original_hash",
        "replica_hash",
        F.when(F.col("replica_hash").isNull(), "missing")
        .when(F.col("original_hash").isNull(), "extra")
        .otherwise("changed")
        .alias("finding"),
    )


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that two replicas do not share.

    Both take the columns of ``record_hashes``. Returns ``archive``, ``offset`` (in the
    original, or in the replica for an extra record), ``record_id``, ``original_hash``,
    ``replica_hash`` and ``finding``: "changed", "missing" (from the replica) or "extra".
    Equal replicas, and two empty ones, give no rows. Records that only moved, as all do
    behind one whose length has changed, are intact. Repeated ids are matched by their
    bytes first and then in their order.

    Records are hashed once. Hashes of offset ranges form a tree per archive, and only
    children of nodes that differ are compared, from the roots down to the records.
    """
    leaves = [stored(record_hashes(r), "record-hashes") for r in (original, replica)]
    last = max(x.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for x in leaves)
    depth = 0
    while last // RANGE_BYTES >= FANOUT**depth:
        depth += 1
    trees = [merkle_levels(x, depth) for x in leaves]
    differing = _unequal(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in range(depth - 1, -1, -1):
        parents = differing.withColumnRenamed("node", "parent")
        below = [
            t[level].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi")
            for t in trees
        ]
        differing = _unequal(*[x.select("archive", "node", "hash") for x in below], ["archive", "node"]).select("archive", "node")
    suspect = [
        x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
        .join(differing, ["archive", "node"], "left_semi")
        .select("archive", "record_id", "offset", "hash")
        for x in leaves
    ]
    return _damage(*suspect)
