"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Golden-ratio points,
mapped through the cumulative targets, give each slot its source, so every
stretch of the mix is close to the target weights. The n-th slot of a source
takes the n-th block of that source's shuffled text; after the last block the
source starts over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfscope.llm.checkpoints import checkpointed

GOLDEN = 0.6180339887498949
#: Parts of each source's shuffled order; each part is summed up on its own.
PARTS = 4096
#: Slots that are ranked together.
SLOT_RUN = 1 << 13
#: Cells of the unit interval by which slots find their source.
CELLS = 1024
#: More slots than the targets need, so that few sources lack slots at the end.
SPARE_SLOTS = 0.02


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` for each document. Sources in code
    point order, a null source last, get the weights in turn and share
    ``share`` times all words by weight. No target exceeds ``most_repeats``
    times its source's size; what is left over goes to the other sources by
    weight.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (turn % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * F.lit(most_repeats))
              .withColumn("fills_at", F.col("most") / F.col("weight")))
    by_level = W.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def _shuffled_offsets(sized: DataFrame) -> DataFrame:
    """``sized`` with the words before each document in its source's shuffled order."""
    shuffled = (sized.withColumn("order", F.xxhash64(F.lit("shuffle"), "doc_id"))
                .withColumn("part", F.pmod("order", F.lit(PARTS))))
    parts = (shuffled.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("before_part", F.coalesce(F.sum("part_size").over(
                 W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
             .withColumnRenamed("source", "of_source").withColumnRenamed("part", "of_part"))
    inside = W.partitionBy("source", "part").orderBy("order", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    return (shuffled.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(parts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
            .select("doc_id", "source", "size", (F.col("before") + F.col("before_part")).alias("offset")))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The source of each slot and its rank among that source's slots: ``slot``, ``source``, ``block``.

    A source to which the points give fewer slots than its target has blocks
    gets the missing ones after all others.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    bounds = (targets.where("target > 0").withColumn(
        "high", F.sum("target").over(W.orderBy(F.col("source").asc_nulls_last())) / F.lit(total or 1.0))
        .withColumn("low", F.col("high") - F.col("target") / F.lit(total or 1.0))
        .withColumn("cell", F.explode(F.sequence(
            F.greatest(F.floor(F.col("low") * CELLS) - 1, F.lit(0)), F.floor(F.col("high") * CELLS) + 1)))
        .select("source", "low", "high", "cell"))
    number = int(total / block_words * (1 + SPARE_SLOTS)) + 1 if total else 0
    slots = (spark.range(number)
             .withColumnRenamed("id", "slot")
             .withColumn("point", ((F.col("slot") + 1) * F.lit(GOLDEN)) % 1)
             .withColumn("cell", F.floor(F.col("point") * CELLS)))
    placed = (slots.join(bounds, "cell").where("point >= low and point < high")
              .select("slot", "source", F.floor(F.col("slot") / SLOT_RUN).alias("run")))
    runs = (placed.groupBy("source", "run").agg(F.count("*").alias("slots"))
            .withColumn("earlier", F.coalesce(F.sum("slots").over(
                W.partitionBy("source").orderBy("run").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
            .withColumnRenamed("source", "of_source").withColumnRenamed("run", "of_run"))
    given = runs.groupBy("of_source").agg(F.sum("slots").alias("slots"))
    short = (targets.join(given, F.col("source").eqNullSafe(F.col("of_source")), "left")
             .select("source", F.coalesce("slots", F.lit(0)).alias("given"),
                     F.ceil(F.floor("target") / block_words).alias("needed")).where("given < needed"))
    appended = (short.withColumn("begin", F.lit(number) + F.coalesce(F.sum(F.col("needed") - F.col("given")).over(
                    W.orderBy(F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("block", F.explode(F.sequence(F.col("given"), F.col("needed") - 1)))
                .select((F.col("begin") + F.col("block") - F.col("given")).alias("slot"), "source", "block"))
    return (placed.withColumn("rank", F.row_number().over(W.partitionBy("source", "run").orderBy("slot")) - 1)
            .join(runs, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("run") == F.col("of_run")))
            .select("slot", "source", (F.col("rank") + F.col("earlier")).alias("block"))
            .unionByName(appended))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_repeats: float = 2.0, block_words: int = 128, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents, and the documents with what the mix takes of each.

    The first table lists ``slot``, ``slot_word``, ``doc_id``, ``source``,
    ``first_word`` and ``words``: in order of slots and of the words before a
    piece in its slot, which words of which document follow each other.
    The second has one row per document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``pieces``, its rows of the first table as an array in slot order.

    A null text has no words. A null source is a source of its own. Rows with
    equal id and source count as one document. The same documents give the
    same mix, whatever their order. An empty table gives two empty tables.
    """
    sized = checkpointed(
        documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                         word_count(F.col(text_column)).alias("size"))
        .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    targets = checkpointed(source_targets(sized, weights, share, most_repeats))
    wanted = targets.withColumnRenamed("source", "of_source")
    placed = _shuffled_offsets(sized).join(wanted, F.col("source").eqNullSafe(F.col("of_source")))

    rounds = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")) - 1, F.lit(0)))
    passes = (placed.where("size > 0").withColumn("round", F.explode(rounds))
              .withColumn("begin", F.col("offset") + F.col("round") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), F.floor("target")))
              .where("begin < end")
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))))
    slots = (slot_schedule(targets, block_words)
             .withColumnRenamed("source", "slot_source").withColumnRenamed("block", "slot_block"))
    start = F.greatest("begin", F.col("block") * block_words)
    stop = F.least("end", (F.col("block") + 1) * block_words)
    pieces = (passes.join(slots, F.col("source").eqNullSafe(F.col("slot_source"))
                          & (F.col("block") == F.col("slot_block")))
              .select("slot", (start - F.col("block") * block_words).alias("slot_word"), "doc_id", "source",
                      (start - F.col("begin")).alias("first_word"), (stop - start).alias("words")))
    taken = (pieces.groupBy("doc_id", "source").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("slot", "slot_word", "first_word", "words"))).alias("pieces"))
             .withColumnRenamed("doc_id", "of_doc").withColumnRenamed("source", "from_source"))
    totals = (sized.join(wanted, F.col("source").eqNullSafe(F.col("of_source")))
              .join(taken, F.col("doc_id").eqNullSafe(F.col("of_doc"))
                    & F.col("source").eqNullSafe(F.col("from_source")), "left")
              .select("doc_id", "source", "size", "source_size", "target",
                      F.coalesce("taken", F.lit(0)).alias("taken"),
                      F.coalesce("pieces", F.array().cast(taken.schema["pieces"].dataType)).alias("pieces")))
    return pieces, totals
