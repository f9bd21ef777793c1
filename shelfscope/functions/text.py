"""Text expressions for product codes and names."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def strip_numeric_suffix(code: Column) -> Column:
    """Remove a trailing ``.0`` that follows a digit.

    Codes typed into numeric cells come out of the sheet as ``10003466.0``;
    the product code is ``10003466``. Anything else is kept as written.
    """
    return F.when(code.endswith(".0"), F.regexp_replace(code, r"(\d)\.0$", "$1")) \
        .otherwise(code)


def canonical_name(names: Column) -> Column:
    """Names in NFC form, trimmed, with single spaces and in lower case.

    Spark has no Unicode normalisation function; callers apply this to the
    distinct spellings only, never to every fact row. The batch function is
    defined here, self-contained, so it travels to Python workers by value.
    """

    def canonical_batch(batch: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        space = re_.compile(r"\s+")

        def one(value):
            text = ud.normalize("NFC", value)
            return space.sub(" ", text.strip()).lower()

        return batch.map(one, na_action="ignore")

    return F.pandas_udf(canonical_batch, StringType())(names)
