"""Finds the texts of one set that are one edit away from those of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_deletions(text: Column) -> Column:
    """The text and every text it becomes by removing one character."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array())))


def one_edit_apart(left: DataFrame, right: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Pairs of texts, one of either side, that one inserted, removed or replaced character tells apart.

    Two such texts have a form in common once at most one character is removed from each.
    The sides meet on these forms, so no text is compared with all others; the edit distance
    then decides.  NULL pairs with nothing, and repeated texts count once.
    """
    def forms(df: DataFrame, column: str) -> DataFrame:
        texts = df.select(column).where(F.col(column).isNotNull()).distinct()
        return texts.select(column, F.explode(_with_deletions(F.col(column))).alias("_form"))

    pairs = forms(left, left_column).join(forms(right, right_column), "_form")
    return pairs.where(F.levenshtein(left_column, right_column) == 1).select(left_column, right_column).distinct()
