"""Expressions that make fact keys. Gapless keys need a job; see `operators.numbering`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*columns: str) -> Column:
    """The hex MD5 of the values' texts written one after another; null if any value is null."""
    texts = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    return F.expr(f"md5(concat({texts}))")


def unique_row_id() -> Column:
    """A 64-bit key with gaps that is unique within one write and costs no shuffle."""
    return F.monotonically_increasing_id()
