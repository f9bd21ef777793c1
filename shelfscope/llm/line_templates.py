"""Dropping lines that recur across documents, by log-template parsing.

Boilerplate such as cookie notices, bylines or licence lines recurs with small
changes: a date, a number, a name. A tree of fixed depth sorts lines by their
number of tokens and their leading tokens; in each leaf, lines that agree with
the most common one in most positions share its template. The others are
compared where they share a stretch of tokens: the more common ones head
templates of their own, and lines like them join. Of a template found in several
documents, only the earliest line stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfscope.llm.checkpoints import stored

#: A token with a digit is a variable field: a number, date, version or code.
VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*"


def _parsed_lines(documents: DataFrame, depth: int, least_tokens: int) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``masked`` text, ``leaf`` and ``form`` of every line that isn't blank.

    Lines of fewer than ``least_tokens`` tokens have no leaf, and their form is their exact text.
    """
    long = F.size("tokens") >= least_tokens
    line = F.trim(F.col("content"))
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, VARIABLE, "<*>")).otherwise(line)
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .select("doc_id", "line", line.alias("exact"), masked.alias("masked"))
            .withColumn("tokens", F.split("masked", r"\s+"))
            .where(long | F.col("exact").rlike(r"\S"))
            .withColumn("leaf", F.when(long, F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth))))
            .withColumn("form", F.when(long, F.xxhash64("tokens")).otherwise(F.xxhash64("exact")))
            .drop("tokens", "exact"))


def _agreement(tokens: Column, others: Column) -> Column:
    """Share of positions with equal tokens."""
    equal = F.zip_with(tokens, others, lambda a, b: a == b)
    return F.size(F.filter(equal, lambda same: same)) / F.size(tokens)


def _segments(tokens: Column, depth: int, similarity: float) -> Column:
    """Hashes of the stretches that the tokens after the leading ones are cut into: one more than may differ.

    Forms of a leaf that are alike thus share at least one of them.
    """
    size = F.size(tokens)
    count = F.least(size - F.ceil(size * similarity).cast("int") + 1, F.greatest(size - depth, F.lit(1)))
    cut = lambda i: F.lit(depth + 1) + F.floor((size - depth) * i / count).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(i, F.slice(tokens, cut(i), F.greatest(cut(i + 1) - cut(i), F.lit(0)))))


def _headed(forms: DataFrame, depth: int, similarity: float, heads: int = 64) -> DataFrame:
    """``leaf``, ``form`` and ``head`` of each form that is like a more common one.

    Heads are unlike each other, and every other form is like its head. Only
    forms that share a segment are compared: in each round, all forms with the
    ``heads`` most common ones of their segment. What is undecided goes to the next
    round, with four times as many.
    """
    members = stored(forms.withColumn("segments", _segments(F.col("tokens"), depth, similarity))
                     .withColumns({"order": F.struct("lines", "form"), "tokens": F.transform("tokens", lambda t: F.hash(t))})
                     .select("leaf", "form", "order", "tokens", F.explode("segments").alias("segment")))
    placed = []
    while True:
        shared = members.groupBy("leaf", "segment").agg(F.count("*").alias("forms")).where("forms > 1").select("leaf", "segment")
        members = stored(members.join(shared, ["leaf", "segment"]))
        if members.isEmpty():
            break
        rank = F.row_number().over(W.partitionBy("leaf", "segment").orderBy(F.desc("order")))
        tops = stored(members.withColumn("rank", rank).where(F.col("rank") <= heads)
                      .select("leaf", "segment", F.col("order").alias("top"), F.col("tokens").alias("top_tokens")))
        alike = stored(members.join(tops, ["leaf", "segment"])
                       .where((F.col("order") < F.col("top")) & (_agreement(F.col("tokens"), F.col("top_tokens")) >= similarity))
                       .select("leaf", "form", "top").distinct())
        # A form that was compared with all more common ones and is like none of them heads a template.
        times = lambda rows, form: rows.groupBy("leaf", F.col(form).alias("head")).count()
        settled = stored(times(members, "form").join(times(tops, "top.form"), ["leaf", "head", "count"])
                         .join(alike.select("leaf", F.col("form").alias("head")), ["leaf", "head"], "left_anti").select("leaf", "head"))
        found = stored(alike.withColumn("head", F.col("top.form")).join(settled, ["leaf", "head"])
                       .groupBy("leaf", "form").agg(F.max("top").alias("top")).select("leaf", "form", F.col("top.form").alias("head")))
        placed.append(found)
        decided = found.select("leaf", "form").unionByName(settled.withColumnRenamed("head", "form"))
        members = members.join(decided, ["leaf", "form"], "left_anti")
        heads *= 4
    return reduce(DataFrame.unionByName, placed) if placed else forms.select("leaf", "form", F.col("form").alias("head")).limit(0)


def recurring_lines(documents: DataFrame, depth: int = 3, similarity: float = 0.7, least_tokens: int = 4,
                    short_line_documents: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines to drop: ``doc_id``, ``line`` (from 0), ``template`` and ``kept_doc_id``.

    A line is dropped if its template occurs in more than one document and
    not for the first time, in order of document id and line. Lines of fewer
    than ``least_tokens`` tokens say too little to be compared in part: they
    recur if the same text is a line of ``short_line_documents`` documents or
    more. Blank lines stay, as do lines that recur in one document only. A
    null or empty text has no lines to drop; rows with a null id are left
    alone. Other columns are ignored.
    """
    texts = (documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
             .where("doc_id is not null"))
    parsed = _parsed_lines(texts, depth, least_tokens)
    lines = stored(parsed.select("doc_id", "line", "leaf", "form", F.when(F.col("leaf").isNotNull(), F.col("masked")).alias("masked")))
    long, short = lines.where("leaf is not null"), lines.where("leaf is null")
    common = (short.groupBy("form").agg(F.count_distinct("doc_id").alias("documents"))
              .where(F.col("documents") >= short_line_documents).select("form"))
    forms = long.groupBy("leaf", "form").agg(
        F.count("*").alias("lines"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    mixed = (forms.groupBy("leaf").agg(F.count("*").alias("forms"), F.max_by("form", F.struct("lines", "form")).alias("head"),
                                       F.min("low").alias("low"), F.max("high").alias("high"))
             .where("forms > 1 and low < high").select("leaf", "head"))
    variants = stored(long.join(mixed, "leaf").groupBy("leaf", "head", "form")
                      .agg(F.any_value("masked").alias("masked"), F.count("*").alias("lines"))
                      .select("leaf", "head", "form", "lines", F.split("masked", r"\s+").alias("tokens")))
    heads = variants.where("form = head").select("leaf", F.col("tokens").alias("head_tokens"))
    compared = variants.where("form != head").join(heads, "leaf")
    like_head = _agreement(F.col("tokens"), F.col("head_tokens")) >= similarity
    others = compared.where(~like_head).select("leaf", "form", "lines", "tokens")
    alike = (compared.where(like_head).select("leaf", "form", "head")
             .unionByName(_headed(others, depth, similarity)))
    placed = (long.join(alike, ["leaf", "form"], "left")
              .select("doc_id", "line", F.xxhash64("leaf", F.coalesce("head", "form")).alias("template"))
              .unionByName(short.join(common, "form").select("doc_id", "line", F.col("form").alias("template"))))
    recurring = (placed.groupBy("template")
                 .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max("doc_id").alias("high"))
                 .where("first.doc_id < high"))
    return (placed.join(recurring, "template").where(F.struct("doc_id", "line") != F.col("first"))
            .select("doc_id", "line", "template", F.col("first.doc_id").alias("kept_doc_id")))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines whose numbers (from 0, ascending) are in the array ``dropped``."""
    def kept(lines: Column) -> Column:
        bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
        stretches = F.transform(F.sequence(F.lit(1), F.size(dropped) + 1), lambda i: F.slice(
            lines, F.element_at(bounds, i) + 2, F.element_at(bounds, i + 1) - F.element_at(bounds, i) - 1))
        return F.array_join(F.flatten(stretches), "\n")
    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def drop_recurring_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         **settings) -> DataFrame:
    """The documents with recurring lines cut from their texts; every row and all columns stay."""
    dropped = (recurring_lines(documents, id_column=id_column, text_column=text_column, **settings)
               .groupBy(F.col("doc_id").alias("__of")).agg(F.array_sort(F.collect_set("line")).alias("__dropped")))
    cut = F.when(F.col("__dropped").isNull(), F.col(text_column)).otherwise(
        without_lines(F.col(text_column), F.col("__dropped")))
    return (documents.join(dropped, documents[id_column] == F.col("__of"), "left")
            .withColumn(text_column, cut).drop("__of", "__dropped"))
