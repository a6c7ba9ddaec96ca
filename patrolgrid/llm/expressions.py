"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: the space and U+0009 to U+000D.
SPACES = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda, the optimizer may otherwise paste the expression of an array
    column in place of its name and compute it again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES, -1), "")


def bitmap(numbers: DataFrame, size: int) -> DataFrame:
    """One row with an array ``bits`` of 64-bit words, in which bit ``number % size`` is set for every ``number``."""
    bit = F.pmod("number", F.lit(size))
    bits = numbers.select((bit / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(pmod(number, {size}) % 64 as int))").alias("bits"))
    none = numbers.sparkSession.range(size // 64).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    by_word = bits.union(none).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return by_word.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits"))


def has_bit(bits: Column, number: Column, size: int) -> Column:
    """Whether the bit of ``number`` is set in a bitmap of ``size`` bits."""
    bit = F.pmod(number, F.lit(size))
    return F.getbit(F.get(bits, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1
