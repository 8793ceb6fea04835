"""Merkle manifest of a dataset: one hash for the whole, and a proof for every record.

Each record is a leaf. The leaves of a source, in order of ``doc_id``, are hashed in runs of 16
to parents, these again, and so on until one node is left for the source. The sources' nodes are
joined to one root in the same way. Whoever knows the root can check a single record with the
hashes of its siblings alone.

Every level is one window over runs: lag and lead at fixed offsets give a node its siblings, masked
by its slot and the length of its run, and the first child of each run hashes the parent. A level is a
sixteenth of the one below. On the way back each run receives the path above its parent,
so that the leaves, which are nearly all of the data, are joined once, by run. No window holds more
than a run, whatever the size of a source: leaves get their places from a range-partitioned order
and the number of leaves before each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.lookup import checked_broadcast, stored

FAN_OUT = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sha(*texts: F.Column) -> F.Column:
    """Lower-case hex SHA-256 of the texts put together."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def field(value: F.Column) -> F.Column:
    """A value with its length in bytes before it, so that no two records read alike; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(columns: list[str], **changed: F.Column) -> F.Column:
    """The hash of a record's ``columns``; ``changed`` puts other values in place of some."""
    return sha(*[field(changed.get(c, F.col(f"`{c}`"))) for c in columns])


def lower_cased(text: str) -> F.Column:
    """Column ``text`` with A-Z, and nothing else, in lower case."""
    return F.translate(F.col(text), _UPPER, _LOWER)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) within ``tree`` by ``order``, and ``n``, the nodes of the tree.

    Row numbers of a globally sorted table grow within each partition, so a place is the row's
    distance from the first row of its tree there, plus the tree's rows in earlier partitions.
    """
    ordered = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("part", F.spark_partition_id()).withColumn("number", F.monotonically_increasing_id()))
    parts = ordered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
             .withColumn("n", F.sum("size").over(Window.partitionBy("tree"))).drop("size"))
    return (ordered.join(checked_broadcast(parts, materialize=True), ["tree", "part"])
            .withColumn("place", F.col("number") - F.col("first") + F.col("before"))
            .drop("part", "number", "first", "before"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run``, ``slot`` and the hashes of the run's earlier and later nodes, joined, as ``left`` and ``right``."""
    nodes = (nodes.withColumn("run", F.floor(F.col("place") / FAN_OUT)).withColumn("slot", F.col("place") % FAN_OUT)
             .withColumn("length", F.least(F.lit(FAN_OUT), F.col("n") - F.col("run") * FAN_OUT)))
    run = Window.partitionBy("tree", "run").orderBy("slot")
    offsets = range(1, FAN_OUT)
    left = [F.when(F.col("slot") >= i, F.lag("hash", i).over(run)).otherwise("") for i in reversed(offsets)]
    right = [F.when(F.col("slot") + i < F.col("length"), F.lead("hash", i).over(run)).otherwise("") for i in offsets]
    return nodes.withColumn("left", F.concat(*left)).withColumn("right", F.concat(*right)).drop("length")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: one node per run. The only node of a tree is its root and stays as it is."""
    root = F.when(F.col("n") == 1, F.col("hash")).otherwise(sha(F.col("hash"), F.col("right")))
    return nodes.where("slot = 0").select("tree", root.alias("hash"), F.col("run").alias("place"),
                                          F.ceil(F.col("n") / FAN_OUT).alias("n"))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the roots, leaves first and at least those, and the roots, one per tree."""
    widest = leaves.agg(F.max("n")).first()[0] or 0
    levels, nodes = [], leaves
    while widest > 1 or not levels:
        levels.append(_with_siblings(nodes))
        nodes = stored(_parents(levels[-1]))
        widest = -(-widest // FAN_OUT)
    return levels, nodes


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with the siblings on all levels put before the ``path`` that ``roots`` (``tree, path``) has.

    Other columns of ``roots`` are handed down unchanged.
    """
    handed = [c for c in roots.columns if c != "tree"]
    above = roots.withColumn("run", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(F.struct("left", "right")), "path"))
        found = level.join(above, ["tree", "run"]).withColumn("path", path)
        above = found.select("tree", F.col("place").alias("run"), *handed)
    return found


def folded(start: F.Column) -> F.Column:
    """The root that follows from hash ``start`` and the siblings in ``path``."""
    return F.aggregate("path", start, lambda reached, step: sha(step["left"], reached, step["right"]))


def proof_text(path: str) -> F.Column:
    """All hashes of a proof, joined level by level, those left of the record first."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def merkle_manifest(records: DataFrame, columns: list[str], tree: str = "source", key: str = "doc_id",
                    received: F.Column | None = None) -> DataFrame:
    """One row per record: ``key, leaf, subroot, root, path, folded_root, verified``.

    ``columns`` go into the leaf, ``tree`` names the column whose values get a tree each, and ``key``
    orders its leaves. Null comes first in both; a null name and an empty one are different trees.
    Records that share the key are ordered by their hashes, so equal tables have equal roots. ``path``
    holds the hashes left and right of the record on every level up to the root. ``received`` is the leaf
    hash of the record as it was received, if that may differ: the root is folded from it, and
    ``verified`` says whether it is the manifest's. An empty table gives no rows.
    """
    leaf = leaf_hash(columns)
    # A text before each name tells null, which sorts first, from an empty name.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))
    leaves = stored(records.select(name.alias("tree"), F.col(f"`{key}`").alias("key"), leaf.alias("hash"),
                                   F.coalesce(received, leaf).alias("received") if received is not None
                                   else leaf.alias("received")))
    levels, subroots = _levels(_placed(leaves, ["key", "hash"]))
    names, root = _levels(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), ["name"]))
    top = root.select("tree", F.col("hash").alias("root"),
                      F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = _with_paths(names, top).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    found = _with_paths(levels, stored(tops)).withColumn("folded_root", folded(F.col("received")))
    return found.select(F.col("key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", "path", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
