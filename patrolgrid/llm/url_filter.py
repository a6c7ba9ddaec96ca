"""Allow or block pages by address: by rules first, by a trained model for the rest.

The model, gradient-boosted trees over the form of an address, learns which addresses the rules
block. Under a suffix that rules speak of, such as ``net``, whatever they do not block counts as
allowed: where they only ever block, the suffix would otherwise seem to have no good pages. The
model never sees the words of a host, so it carries over to unknown ones.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.llm.expressions import let
from patrolgrid.llm.staging import stage

#: (verdict, host and path). A rule holds for its host and all hosts below it.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
#: Most addresses that the model learns from, and the least of them behind a suffix's own share.
LABELLED, SUFFIX_LEAST = 20_000, 10
#: The model blocks an address only if it is this sure.
LEAST_PROBABILITY = 0.8
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "suffix_blocked")


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rule(rules: tuple[tuple[str, str], ...], value: int) -> Column:
    """Verdict (0) or text (1) of the longest rule that fits ``host`` and ``path``; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule[1].partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{name}")) & F.col("path").startswith(slash + rest)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return let(chars, lambda all_: F.aggregate(
        F.array_distinct(all_), F.lit(0.0),
        lambda acc, c: acc - let(F.size(F.filter(all_, lambda x: x == c)) / F.size(all_), lambda p: p * F.log2(p))))


def address_features(pages: DataFrame, blocked: dict[str, float], usual: float) -> DataFrame:
    """``pages`` with the model's features. ``blocked``: share of blocked addresses by last host part."""
    address = F.coalesce("url", F.lit(""))
    shares = F.create_map(*[F.lit(x) for pair in blocked.items() for x in pair]) if blocked else None
    suffix = F.substring_index("host", ".", -1)
    return pages.withColumns({
        "length": F.length(address).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.coalesce(F.try_divide(F.regexp_count(address, F.lit("[0-9]")), F.length(address)), F.lit(0.0)),
        "entropy": _entropy(F.concat("host", "path")),
        "parameters": F.regexp_count(address, F.lit("[?&][^=&#]+=")).cast("double"),
        "suffix_blocked": F.coalesce(F.try_element_at(shares, suffix), F.lit(usual)) if blocked else F.lit(usual)})


def train(labelled: DataFrame):
    """A function that adds ``blocked`` (0 or 1) to rows with ``url``, ``host`` and ``path``.

    ``labelled`` has these and ``label``, 1 for blocked. With a single label, or none, there is
    nothing to learn: all get that label, or 0.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        only = float(next(iter(counts), 0))
        return lambda pages: pages.withColumn("blocked", F.lit(only))
    suffixes = labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        F.count("*").alias("n"), F.avg("label").alias("share")).where(F.col("n") >= SUFFIX_LEAST)
    blocked = {r["suffix"]: r["share"] for r in suffixes.collect()}
    usual = counts[1] / sum(counts.values())
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, predictionCol="blocked")
    model = model.setThresholds([1 - LEAST_PROBABILITY, LEAST_PROBABILITY]).fit(
        vectors.transform(address_features(labelled, blocked, usual)).coalesce(2))
    return lambda pages: model.transform(vectors.transform(address_features(pages, blocked, usual)))


def judge_addresses(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    NULL and malformed addresses have an empty host and path and are left to the model.
    """
    parts = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = parts.withColumns({"rule": _rule(rules, 1), "ruled": _rule(rules, 0)})
    blocked = F.coalesce(F.col("ruled") == "block", F.lit(False))
    suffixes = sorted({rule.partition("/")[0].rpartition(".")[2] for _, rule in rules})
    spoken_of = ruled.where(F.substring_index("host", ".", -1).isin(suffixes))
    sample = stage(spoken_of.orderBy(F.xxhash64("url", "page_id")).limit(LABELLED)
                   .select("url", "host", "path", blocked.cast("int").alias("label")))
    judged = train(sample)(ruled)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("blocked") == 1, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    return judge_addresses(spark.read.parquet(f"{source_dir}/pages.parquet"))
