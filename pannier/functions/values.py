"""Shared conventions for normalising labels and summing monetary amounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, translate, trim


def clean_label(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters only; null if the result is empty."""
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))


def sum_amounts(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(18,2)")
