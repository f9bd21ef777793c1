"""Validation of sales workbook headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import REQUIRED_HEADERS


def validate_headers(headers: DataFrame,
                     required: list[str] | None = None) -> DataFrame:
    """One row per workbook: missing required headers, extra ones, acceptance.

    ``headers`` has one row per (source_file, position) with the header text as
    written. Headers are trimmed of surrounding spaces and then compared
    exactly, case included; their order in the sheet does not matter, so
    reordered or padded headers never change the verdict. ``missing`` keeps
    the order of the required list and ``extra`` the order of the sheet; both
    are empty arrays when there is nothing to list.

    The grouped rows per workbook are bounded by the width of its header row.
    """
    required = list(required or REQUIRED_HEADERS)
    required_array = F.array(*[F.lit(h) for h in required])
    per_workbook = (
        headers
        .select("source_file", "sheet", "position",
                F.trim(F.col("header")).alias("header"))
        .groupBy("source_file")
        .agg(
            F.min("sheet").alias("sheet"),
            F.array_sort(F.collect_list(F.struct("position", "header")))
            .alias("cells"),
        )
    )
    names = F.transform(F.col("cells"), lambda cell: cell["header"])
    return per_workbook.select(
        "source_file",
        "sheet",
        F.filter(required_array, lambda h: ~F.array_contains(names, h)).alias("missing"),
        F.transform(
            F.filter(F.col("cells"), lambda cell: ~F.array_contains(required_array, cell["header"])),
            lambda cell: cell["header"],
        ).alias("extra"),
    ).withColumn("accepted", F.size("missing") == 0)
