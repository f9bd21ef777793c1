"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a source, in order of their ids, are hashed
together 16 at a time, level by level, until one digest is left: the source's.
The digests of all sources give that of the dataset in the same way. A row's
proof lists the digests that it was hashed with, so anyone who has the row, its
proof and the dataset's digest can tell whether the row is part of it unchanged.

A leaf's rank in its source, written in base 16, is its path through the tree.
Blocks of 4,096 nodes are built at once: the digits of the rank are grouped away
one by one, each time nesting the nodes below in an array. Taking the nested
arrays apart again gives the proofs. Blocks are the nodes of the tree above them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfscope.llm.checkpoints import stored

#: Nodes hashed together, as a power of two: a hexadecimal digit of the rank.
DIGIT_BITS = 4
#: Digits of the rank that one block covers.
BLOCK_DIGITS = 3
STEPS = "array<struct<before:array<string>,after:array<string>>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: every value as its length in bytes, a colon and the value; ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def proof_root(leaf: Column, proof: Column) -> Column:
    """The dataset's digest as it follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(
        F.array_join(step["before"], ""), node, F.array_join(step["after"], "")))


def proof_siblings(proof: Column) -> Column:
    """All digests of a proof, level by level and from left to right."""
    return F.flatten(F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``rank`` (from 0) in their tree and the tree's ``height``.

    Nodes are dealt out and written by ranges, each of which is ranked on its
    own, so a tree with most of the nodes is shared out like any other.
    """
    ranges = stored(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    tree = W.partitionBy("tree")
    parts = ranges.groupBy("tree", "range").agg(F.count("*").alias("rows")).select(
        "tree", "range", F.sum("rows").over(tree).alias("size"),
        F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    height = F.when(F.col("size") > 1, F.length(F.hex(F.col("size") - 1))).otherwise(0)
    rank = F.row_number().over(W.partitionBy("tree", "range").orderBy(*order)) - 1
    return (ranges.withColumn("rank", rank).join(parts, ["tree", "range"])
            .select("tree", (F.col("rank") + F.col("earlier")).alias("rank"), height.alias("height"), "digest", "of"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes: ``tree``, ``block``, ``height``, ``digest`` and the nested ``nodes`` below."""
    digits = [F.shiftright("rank", DIGIT_BITS * i).bitwiseAND(F.lit(15)).alias(f"digit{i}") for i in range(BLOCK_DIGITS)]
    rows = (nodes.select("tree", F.shiftright("rank", DIGIT_BITS * BLOCK_DIGITS).alias("block"), "height", *digits, "digest", "of")
            .repartition("tree", "block"))
    below = "of"
    for i in range(BLOCK_DIGITS):
        left = [f"digit{j}" for j in range(i + 1, BLOCK_DIGITS)]
        rows = rows.groupBy("tree", "block", "height", *left).agg(
            F.sort_array(F.collect_list(F.struct(F.col(f"digit{i}").alias("digit"), "digest", below))).alias("nodes"))
        # A tree that is complete has one node left, which stays as it is.
        rows = rows.withColumn("digest", F.when(
            F.col("height") > i, digest(F.array_join("nodes.digest", ""))).otherwise(F.col("nodes")[0]["digest"]))
        below = "nodes"
    return stored(rows)


def _proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Digest and proof of every node of the blocks, given those of the blocks themselves.

    ``above`` has ``of`` (tree and block), ``proof``, ``subroot`` and ``root``.
    A block and what is known of it meet in a grouping.
    """
    held, known = ["height", "nodes"], ["proof", "subroot", "root"]
    rows = (blocks.select("tree", "block", *held)
            .unionByName(above.select("of.*", *known), allowMissingColumns=True)
            .groupBy("tree", "block").agg(*[F.any_value(c, F.lit(True)).alias(c) for c in [*held, *known]]))
    for i in reversed(range(BLOCK_DIGITS)):
        rows = rows.select("height", *known, F.col("nodes.digest").alias("digests"), F.posexplode("nodes").alias("place", "node"))
        step = F.struct(F.slice("digests", F.lit(1), F.col("place")).alias("before"),
                        F.slice("digests", F.col("place") + 2, F.size("digests")).alias("after"))
        rows = rows.withColumn("proof", F.when(F.col("height") > i, F.concat(F.array(step), "proof")).otherwise(F.col("proof")))
        rows = rows.select("height", *known, "node.*")
    return rows.select("of", "digest", *known)


def _tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All blocks over ranked nodes, lowest first, and one row per tree: ``of``, ``tree`` and ``digest``."""
    levels, floors = [], 0
    height = nodes.agg(F.max("height")).first()[0] or 0
    while not levels or floors < height:
        levels.append(_blocks(nodes))
        floors += BLOCK_DIGITS
        nodes = levels[-1].select("tree", F.col("block").alias("rank"), F.greatest(F.col("height") - BLOCK_DIGITS, F.lit(0)).alias("height"),
                                  "digest", F.struct("tree", "block").alias("of"))
    return levels, nodes.select("of", "tree", "digest")


def dataset_manifest(rows: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     id_column: str = "doc_id", source_column: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``, and the columns ``keep``.

    ``leaf`` is the digest of ``columns`` (see :func:`row_digest`), ``subroot``
    that of the row's source and ``root`` that of the dataset. ``proof`` has a
    step for each level: the digests hashed ``before`` and ``after`` the row's own
    branch. :func:`proof_root` follows it up to the root.

    Sources are ordered byte by byte, a null source first. Rows with equal ids
    are ordered by digest, a null id comes first; repeated rows are leaves of
    their own. An empty table has no rows to return. Only digests and the kept columns are shuffled.
    """
    kept = F.struct(F.col(id_column).alias("doc_id"), *[F.col(c) for c in keep])
    # Without nulls, and in the order of the sources: a null one is the empty text.
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit(""))
    leaves = (rows.select(source.alias("tree"), row_digest(*[F.col(c) for c in columns]).alias("digest"), kept.alias("of"))
              .withColumn("id", F.col("of.doc_id")))
    levels, sources = _tree(_ranked(leaves, ["id", "digest"]))
    subroots = sources.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", "of")
    top_levels, top = _tree(_ranked(subroots, ["source"]))
    known = top.select("of", F.array().cast(STEPS).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for blocks in reversed(top_levels):
        known = _proofs(blocks, known).withColumn("subroot", F.col("digest"))
    for blocks in reversed(levels):
        known = _proofs(blocks, known)
    return known.select("of.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"of.{c}") for c in keep])
