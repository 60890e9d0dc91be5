"""Category encodings: text-ordered codes and one-hot indicators.

Codes are ranked over the table's distinct category texts.  The sorted texts are
one array, as small as the category domain, and a row's code is its text's place
in it, so rows are never shuffled by category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_TEXT = "nan"


def category_text(c: Column) -> Column:
    """A category as decimal text, with missing written as 'nan' (after the digits in text order)."""
    return F.coalesce(c.cast("string"), F.lit(MISSING_TEXT))


def label_encode(df: DataFrame, col: str, text_col: str | None = None, code_col: str | None = None) -> DataFrame:
    """Add the text of ``col`` and its 0-based rank among the table's distinct texts, in code-point order."""
    text_col = text_col or f"{col}_text"
    code_col = code_col or f"{col}_code"
    text = category_text(F.col(col))
    vocabulary = df.agg(F.sort_array(F.collect_set(text))).scalar()
    return df.withColumn(text_col, text).withColumn(
        code_col, (F.array_position(vocabulary, F.col(text_col)) - 1).cast("int")
    )


def one_hot(code: Column, n_codes: int, prefix: str) -> list[Column]:
    """One 0/1 column per code 0..n_codes-1, none dropped."""
    return [F.coalesce((code == F.lit(k)).cast("int"), F.lit(0)).alias(f"{prefix}_{k}") for k in range(n_codes)]
