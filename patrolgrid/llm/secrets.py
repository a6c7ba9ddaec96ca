"""Secrets in texts: known forms by pattern, other credentials by the entropy of their characters.

A span is (start, kind, end) in code points, end exclusive. Three kinds follow fixed patterns
(``assign``: a value given to a name such as ``password``; ``access``: an access key id;
``hex``: a long hexadecimal string). The fourth, ``entropy``, marks long strings of letters and
digits in which some window of ``WINDOW`` characters looks random for its class of characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.llm.expressions import let

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
            r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_LEAST = 6
#: Every assignment has this in it; looking for it first is several times faster.
ASSIGNMENT_SIGN = r"[dDtTnNyY][\"']?\x20*[:=]"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"

#: Alphabets and placeholders look random. They acquit the part between = / _ - that they are in, not its neighbours.
HARMLESS = "(?i:abcdefghij|0123456789|example|placeholder|xxxxxx)"
#: Strings worth measuring: long, and with a digit. Words of prose have none.
#: A long run without digits is taken whole, to be dismissed at once and not at each of its characters.
CANDIDATE = ("(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]{1000,}+(?![0-9])|"
             "(?<![A-Za-z0-9+])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*+[0-9])"
             f"(?:[/_=-]++|(?![A-Za-z0-9+]*?{HARMLESS})[A-Za-z0-9+]++)++")
WINDOW = 20
#: Strings are measured in parts of this length, which overlap so that no window is lost.
PART = 60
#: Matches are put together so many at a time, as an array is copied whenever one is added.
MATCHES = 300
#: Class of characters of a candidate -> bits per character from which a window is random.
LEAST_BITS = {"^[0-9a-fA-F]+$": 3.0, "^[0-9A-Z]+$|^[0-9a-z]+$": 3.6, "": 3.8}
#: Harmless strings as a whole: UUIDs, numbers and dates, and what has no digit.
ALLOWED = (r"^[/_=-]*[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}[/_=-]*$|^[0-9TZ_/+=-]+$"
           r"|^[^0-9]+$")


def _spans(text: Column, pattern: str, kind: str, least: int = 0, sign: str = "") -> Column:
    """Leftmost non-overlapping matches of a pattern, as sortable structs with their string.

    Positions follow from the lengths of the matches and of the pieces between them. With
    ``least``, matches whose second group is shorter are dropped after matching. ``sign`` is a
    cheaper pattern that every match contains.
    """
    def placed(pieces: Column, found: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(pieces, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                            end.alias("end"), F.get(found, i).alias("string"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        def some(acc: Column, first: Column) -> Column:
            last = F.least(first + MATCHES - 1, F.size(found) - 1)
            start = F.struct(acc["at"].alias("at"), none.alias("spans"))
            return let(F.aggregate(F.sequence(first, last), start, step), lambda new: F.struct(
                new["at"].alias("at"), F.concat(acc["parts"], F.array(new["spans"])).alias("parts")))

        start = F.struct(F.lit(0).alias("at"), F.filter(F.array(none), lambda _: F.lit(False)).alias("parts"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1, F.lit(MATCHES)), start, some,
                           lambda acc: F.flatten(acc["parts"]))

    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,string:string>>)")
    matches = let(F.split(text, pattern, -1), lambda pieces: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: placed(pieces, found)))
    if least:
        matches = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)), lambda values: F.filter(
            matches, lambda _, i: F.length(F.get(values, i)) >= least))
    return F.when(text.rlike(sign) & text.rlike(pattern) if sign else text.rlike(pattern), matches).otherwise(none)


def _part_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``WINDOW`` characters in a row.

    The window slides by one character: the counts of the character that leaves and of the one
    that enters change the sum of n log2(n), and nothing else is counted again.
    """
    total = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]
    more = F.lit([0.0] + [b - a for a, b in zip(total, total[1:])])  # what the n-th of a character adds

    def times(char: Column, start: Column, length: Column) -> Column:
        return let(F.substring(string, start + 1, length), lambda window: F.length(window) - F.length(
            F.replace(window, char, F.lit(""))))

    def step(acc: Column, i: Column) -> Column:
        first = F.greatest(i - WINDOW + 1, F.lit(0))
        leaves = times(F.substring(string, i - WINDOW + 1, F.lit(1)), i - WINDOW, F.lit(WINDOW))
        enters = times(F.substring(string, i + 1, F.lit(1)), first, i - first)
        changed = acc["sum"] - F.when(i >= WINDOW, F.get(more, leaves)).otherwise(F.lit(0.0)) + F.get(more, enters + 1)
        return let(changed, lambda new: F.struct(new.alias("sum"), F.when(
            i >= WINDOW - 1, F.least(new, acc["least"])).otherwise(acc["least"]).alias("least")))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(total[-1]).alias("least"))
    return F.aggregate(F.sequence(F.lit(0), F.length(string) - 1), start, step,
                       lambda acc: F.lit(math.log2(WINDOW)) - acc["least"] / WINDOW)


def _random_looking(string: Column) -> Column:
    least = F.lit(None).cast("double")
    for characters, bits in reversed(LEAST_BITS.items()):
        least = F.when(string.rlike(characters), F.lit(bits)).otherwise(least)
    part = f"(?=(.{{1,{PART}}})).{{1,{PART - WINDOW + 1}}}"
    parts = F.regexp_extract_all(string, F.lit(part), F.lit(1))
    return ~string.rlike(ALLOWED) & let(least, lambda bits: F.exists(parts, lambda p: _part_entropy(p) >= bits))


def secret_spans(text: Column) -> Column:
    """All spans of a text, by start, then kind. Spans of the fixed patterns always stay; a
    random-looking string is added unless one of them covers it. NULL and empty texts have none."""
    text = F.coalesce(text, F.lit(""))
    known = F.concat(_spans(text, ASSIGNED, "assign", ASSIGNED_LEAST, ASSIGNMENT_SIGN),
                     _spans(text, ACCESS_KEY, "access"), _spans(text, HEXADECIMAL, "hex"))
    random = F.filter(_spans(text, CANDIDATE, "entropy"), lambda s: _random_looking(s["string"]))

    def uncovered(fixed: Column) -> Column:
        return F.filter(random, lambda s: ~F.exists(
            fixed, lambda f: (f["start"] <= s["start"]) & (s["end"] <= f["end"])))

    return let(known, lambda fixed: F.sort_array(F.concat(fixed, uncovered(fixed))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, overlapping ones by a single one.

    Texts without secrets, NULL and empty texts stay as they are. A column ``n_chars`` follows
    the length of a changed text. Other columns, repeated rows and row counts do not change.
    """
    def masked(value: Column, spans: Column) -> Column:
        def step(acc: Column, s: Column) -> Column:
            apart = s["start"] >= acc["at"]
            kept = F.when(apart, F.concat(F.substring(value, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                            F.concat(acc["out"], F.coalesce(kept, F.lit(""))).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(spans, start, step, lambda acc: F.concat(
            acc["out"], F.substring(value, acc["at"] + 1, F.length(value))))

    old = F.col(f"`{text}`")
    new = let(secret_spans(old), lambda spans: F.when(F.size(spans) > 0, masked(old, spans)).otherwise(old))
    both = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), new.alias("new"))

    def column(name: str) -> Column:
        value = F.col("row").getField(name)
        if name == text:
            value = F.col("new")
        elif name == "n_chars":
            value = F.when(F.col("new") != F.col("row").getField(text),
                           F.length("new").cast(docs.schema[name].dataType)).otherwise(value)
        return value.alias(name)

    return both.select(*[column(c) for c in docs.columns])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("all"))
    count = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    fixed = F.filter("all", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(spans_text(fixed), 256).alias("base_sha256"), spans_text(F.col("all")).alias("spans"),
        count("entropy").alias("n_entropy"))
