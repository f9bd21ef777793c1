"""One spelling for each name in the sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import canonical_name
from shelfscope.session import written

#: Columns whose values are names that people type.
NAME_COLUMNS = ("product_name", "business", "category", "subcategory", "brand")


def canonical_spellings(typed: DataFrame, columns: Iterable[str] = NAME_COLUMNS) -> DataFrame:
    """``spelling`` and canonical ``name`` of the distinct values that aren't canonical as written, as a written table."""
    spellings = typed.select(F.explode(F.array(*columns)).alias("spelling")).where("spelling is not null").distinct()
    return written(spellings.withColumn("name", canonical_name(F.col("spelling"))).where("name != spelling"), "canonical-spellings")


def replaced_spellings(typed: DataFrame, columns: Iterable[str] = NAME_COLUMNS) -> DataFrame:
    """``column``, ``spelling`` and ``replacement`` of every spelling that isn't its name's usual one.

    Spellings of one column that differ only in case, spacing or Unicode form
    are one name. Its usual spelling is on the most rows; of equally common
    ones it is the first in code-point order. The counted spellings are written
    first, so the sales are read once.
    """
    spelled = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns]))
    counted = (typed.select(spelled).where("spelling is not null")
               .groupBy("column", "spelling").agg(F.count("*").alias("rows")))
    spellings = written(counted.withColumn("name", canonical_name(F.col("spelling"))), "counted-spellings")
    usual = F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("replacement")
    names = spellings.groupBy("column", "name").agg(usual, F.count("*").alias("spellings")).where("spellings > 1")
    return (spellings.join(names, ["column", "name"]).where("spelling != replacement")
            .select("column", "spelling", "replacement"))


def with_usual_spellings(typed: DataFrame, replaced: DataFrame, columns: Iterable[str] = NAME_COLUMNS) -> DataFrame:
    """The sales with every spelling in ``replaced`` exchanged; all rows and other values stay as they are.

    Read ``replaced`` from a written table: Spark then knows its size, and
    shuffles the sales only for columns with too many spellings to send to
    every executor.
    """
    harmonized = typed
    for column in columns:
        spellings = replaced.where(F.col("column") == column).select(F.col("spelling").alias("_spelling"), "replacement")
        harmonized = (harmonized.join(spellings, F.col(column) == F.col("_spelling"), "left")
                      .withColumn(column, F.coalesce("replacement", column)).drop("_spelling", "replacement"))
    return harmonized.select(*typed.columns)
