"""Document fingerprints that survive edits, from words of middling rarity.

Words that nearly every document has say nothing about a text, and words that hardly any has
are often noise. A text's terms within a band of inverse document frequency are sorted, and the
terms that fall in each of several random subsets of this lexicon are hashed. An edit changes
only the hashes of the subsets that it touches.

Subsets come in levels of ever fewer terms, so that short and long texts alike have subsets
with about one term each; those are the ones that part of a text can still agree on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolgrid.llm.expressions import let, words

#: Share of all documents that a term of the lexicon occurs in.
RAREST, COMMONEST = 0.0002, 0.05
LEVELS, PARTS = 6, 32
#: Levels with more terms than this are left out, but for the last: any edit changes all of their subsets.
MOST_TERMS = 4 * PARTS
#: A level with fewer subsets in use says too little on its own.
LEAST_USED = 8
#: Terms are told apart by so many ids in the lexicon, a bitmap of 128 KiB at any corpus size. In
#: a larger vocabulary rare words share ids, and the band applies to what they occur in together.
IDS = 2 ** 20


def terms(text: Column) -> Column:
    """Hashes of the different words of a text, whatever their case."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row, whose array of 64-bit words has a bit set for each term id within the band."""
    term_id = F.pmod("term", F.lit(IDS))
    seen = (docs.select(F.explode(terms(F.col(f"`{text}`"))).alias("term"))
            .groupBy(term_id.alias("id")).count())
    n = docs.count()
    kept = seen.where(F.col("count").between(RAREST * n, COMMONEST * n))
    bits = kept.select(F.expr("id div 64").alias("word"), F.expr("shiftleft(1L, cast(id % 64 as int))").alias("bits"))
    none = docs.sparkSession.range(IDS // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    by_word = bits.union(none).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return by_word.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("lexicon"))


def fingerprint(text: Column, known: Column) -> Column:
    """Hashes of the lexicon subsets of a text, level by level; -1 where the text has no term.

    A text without any term in the band is fingerprinted over all its terms. Equal texts have
    equal fingerprints; NULL counts as empty.
    """
    def bits(t: Column, shift: int, n: int) -> Column:
        return F.shiftrightunsigned(t, shift).bitwiseAND(n - 1)

    def split(some: Column, shift: int, n: int, then) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                           lambda j: let(F.filter(some, lambda t: bits(t, shift, n) == j), then))

    def subset(some: Column) -> Column:
        return F.when(F.size(some) == 0, F.lit(-1)).otherwise(F.xxhash64(some).bitwiseAND(0xFFFF).cast("int"))

    unused = F.array_repeat(F.lit(-1), PARTS)
    parts = lambda some: F.flatten(split(some, 32, 4, lambda group: split(group, 34, PARTS // 4, subset)))

    def level(found: Column, k: int) -> Column:
        own = F.filter(found, lambda t: bits(t, 40, 4 ** k) == 0) if k else found
        most = MOST_TERMS if k < LEVELS - 1 else 2 ** 31 - 1
        return let(own, lambda some: F.when(F.size(some).between(1, most), parts(some)).otherwise(unused))

    def hashes(found: Column) -> Column:
        return F.flatten(F.array(*[level(found, k) for k in range(LEVELS)]))

    listed = lambda t: F.getbit(F.get(known, F.shiftright(F.pmod(t, F.lit(IDS)).cast("int"), 6)), F.pmod(t, F.lit(64))) == 1
    in_band = lambda own: F.filter(own, listed)
    chosen = let(terms(text), lambda own: let(in_band(own), lambda band: F.when(F.size(band) > 0, band).otherwise(own)))
    return let(F.sort_array(chosen), hashes)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of equal hashes among the subsets in use, at the sparsest level with enough."""
    def compared(level: int) -> Column:
        part = lambda x: F.slice(x, level * PARTS + 1, PARTS)
        pairs = F.zip_with(part(a), part(b), lambda x, y: F.when((x < 0) & (y < 0), None).otherwise(x == y))
        return let(F.filter(pairs, lambda same: same.isNotNull()), lambda used: F.struct(
            F.size(used).alias("used"), F.size(F.filter(used, lambda same: same)).alias("same")))

    def chosen(levels: Column) -> Column:
        share = F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(
            F.try_divide(F.get(levels, F.lit(0))["same"], F.get(levels, F.lit(0))["used"]), F.lit(0.0)))
        for k in range(1, LEVELS):
            at = F.get(levels, F.lit(k))
            share = F.when(at["used"] >= LEAST_USED, at["same"] / at["used"]).otherwise(share)
        return share

    return let(F.array(*[compared(k) for k in range(LEVELS)]), chosen)


def fingerprint_text(hashes: Column) -> Column:
    """Four hexadecimal digits per subset; dashes where the text has no term."""
    return F.array_join(F.transform(hashes, lambda h: F.when(h < 0, "----").otherwise(
        F.lower(F.lpad(F.hex(h), 4, "0")))), "")
