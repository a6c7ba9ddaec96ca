"""Document quality by weak supervision.

Cheap rules look at each document and vote for it, against it, or abstain. No rule is
trusted as such: expectation-maximisation over the votes of the whole corpus estimates how
often each rule is right, and the posterior probability of good quality decides.

The votes are plain column expressions. The estimation needs only the number of documents
per combination of votes, at most 3^rules rows however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.llm.expressions import let, words
from patrolgrid.llm.staging import stage

MIN_WORDS = 50
#: Percent of words inside repeated three-word windows above which a text is rejected outright.
MAX_REPEATED_PERCENT = 50

#: Rule -> (share, limit up to which it votes for a document, limit from which it votes against).
#: Most defects trip several rules, which is what lets the estimation tell them from chance.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.10),
    "odd_endings": ("n_odd_endings / n_words", 0.05, 0.25),
    "other_than_letters": ("n_other_chars / word_chars", 0.08, 0.11),
    "capitals": ("n_capitals / word_chars", 0.15, 0.40),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.30),
    "repeated_lines": ("n_dup_lines / n_lines", 0.20, 0.50),
    "repeated_words": ("n_repeat_words / n_words", 0.20, 0.40),
    "long_words": ("word_chars / n_words", 10.0, 15.0),
}


def _repeat_words(tokens: Column) -> Column:
    """Words that lie in a three-word window occurring at least twice in the text."""

    def covered(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda s: F.filter(
            s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))))
        in_order = F.sort_array(F.transform(starts, lambda x: x["i"]))
        step = lambda acc, i: F.struct(
            i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"))
        return F.aggregate(in_order, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                           step, lambda acc: acc["n"])

    windows = F.transform(
        F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
               .otherwise(covered(h)))


def text_counts(text: Column) -> Column:
    """One struct of counts of a text (NULL counts as empty)."""
    text = F.coalesce(text, F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            without("[#*$%&|<>]+").cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            _repeat_words(tokens).cast("long").alias("n_repeat_words"),
            without(r"\p{Lu}+").alias("n_capitals"),
            without("!+").alias("n_exclamations"),
            without(r"[^\p{L} \t-\r]+").alias("n_other_chars"),
            F.regexp_count(text, F.lit(r"[^\p{L}\p{N}.,;:?)\"' \t-\r](?=[ \t-\r]|\z)")).alias("n_odd_endings"),
        )

    return let(words(text), counts)


def _votes() -> Column:
    """Votes of all rules, in their order: 1 for the document, -1 against it, 0 abstains."""
    def vote(rule: str) -> Column:
        share, good, bad = RULES[rule]
        top, bottom = share.split(" / ")
        value = F.try_divide(F.col(top), F.col(bottom))
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    return F.array(*[vote(rule) for rule in RULES])


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule votes for, abstains and votes against
    documents of either kind: (for, abstain, against) per rule."""

    prior: float
    on_good: tuple[tuple[float, float, float], ...]
    on_bad: tuple[tuple[float, float, float], ...]

    def weights(self) -> list[tuple[float, float, float]]:
        """Log-odds that each possible vote of each rule adds."""
        return [tuple(math.log(g / b) for g, b in zip(good, bad))
                for good, bad in zip(self.on_good, self.on_bad)]

    def posterior(self, votes: list[int]) -> float:
        odds = math.log(self.prior / (1 - self.prior)) + sum(w[1 - v] for v, w in zip(votes, self.weights()))
        return 1 / (1 + math.exp(-odds))

    def posterior_column(self, votes: Column) -> Column:
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for j, (up, none, down) in enumerate(self.weights()):
            v = F.get(votes, F.lit(j))
            odds = odds + F.when(v == 1, F.lit(up)).when(v == -1, F.lit(down)).otherwise(F.lit(none))
        return 1 / (1 + F.exp(-odds))


#: Where the estimation starts, and how many documents this belief weighs.
START = VoteModel(0.8, ((0.95, 0.045, 0.005),) * len(RULES), ((0.7, 0.05, 0.25),) * len(RULES))
START_WEIGHT = 20
#: A rule that accuses more good documents than this is no rule, so the estimate stays below.
MOST_FALSE_ALARMS = 0.01


def estimate(patterns: list[tuple[list[int], int]], rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over (votes, documents) pairs, from ``START``."""
    model = START
    for _ in range(rounds):
        judged = [(votes, n, model.posterior(votes)) for votes, n in patterns]

        def rates(j: int, start: tuple[float, float, float], share) -> tuple[float, float, float]:
            found = [START_WEIGHT * p for p in start]
            for votes, n, p in judged:
                found[1 - votes[j]] += n * share(p)
            return tuple(x / sum(found) for x in found)

        def on_good(j: int) -> tuple[float, float, float]:
            up, none, down = rates(j, START.on_good[j], lambda p: p)
            least = min(down, MOST_FALSE_ALARMS)
            return up + down - least, none, least

        total = sum(n for _, n, _ in judged) + START_WEIGHT
        model = VoteModel(
            (sum(n * p for _, n, p in judged) + START_WEIGHT * START.prior) / total,
            tuple(on_good(j) for j in range(len(RULES))),
            tuple(rates(j, START.on_bad[j], lambda p: 1 - p) for j in range(len(RULES))))
    return model


def judge_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``quality``.

    The counted rows are staged in the shared folder, so every text is read once. The fields are the counts, ``base_failed`` (fewer than 50 words, or more than half of them
    in repeated three-word windows), ``posterior`` and ``kept``. NULL and empty texts have
    zero counts and fail. Repeated rows are judged alike. A column of ``docs`` already named
    ``quality`` is replaced. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c != "quality"]
    counted = stage(docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                                text_counts(F.col(f"`{text}`")).alias("c")))
    rows = counted.select(
        "row", "c.n_words", "c.word_chars", "c.n_symbols", F.col("c.lines.n").alias("n_lines"),
        F.col("c.lines.dup").cast("long").alias("n_dup_lines"), "c.n_repeat_words",
        "c.n_capitals", "c.n_exclamations",
        "c.n_other_chars", "c.n_odd_endings").withColumn("votes", _votes())
    patterns = rows.where("n_words > 0").groupBy("votes").count().collect()
    model = estimate([(r["votes"], r["count"]) for r in patterns])

    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = (
        rows.withColumn("posterior", F.when(F.col("n_words") == 0, F.lit(0.0))
                        .otherwise(model.posterior_column(F.col("votes"))))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= threshold)))
    return judged.select(*[F.col("row").getField(c).alias(c) for c in others],
                         F.struct(*fields, "base_failed", "posterior", "kept").alias("quality"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge_quality(docs).where("quality.kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "quality.*")
