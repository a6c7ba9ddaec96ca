"""Chat logs to training texts, without the snapshots that a longer log contains.

A chat service logs a conversation again after every turn, so most logs are the beginning of
another. Every log gets a hash of each of its beginnings. A log whose hash is a proper beginning
of another is dropped; of equal logs the least id stays. What is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolgrid.llm.staging import stage

#: Turns that are hashed, and rendered, together; longer conversations take several rows.
TURNS = 1024
TEMPLATE = "<|{role}|>\n{text}<|end|>\n"
#: What every mark of the template starts with, and what stands for it where a speaker wrote it.
MARK, WRITTEN_MARK = "<|", "< |"


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the logs that are no beginning or copy of another.

    The hash of a beginning is the exclusive or of its turns' hashes, each with its number, so
    long logs are hashed in blocks. Repeated rows count once. NULL roles and texts are values.
    """
    hashes = [F.xxhash64("turn", F.coalesce(F.hash("role"), F.lit(0)), "text", F.lit(k)).alias(f"h{k}") for k in (1, 2)]
    rows = turns.select("conv_id", "turn", *hashes).distinct()
    by_turn = rows.groupBy("conv_id", "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    by_turn = stage(by_turn.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS)))

    running = lambda w: [F.bit_xor(h).over(w).alias(h) for h in ("h1", "h2")]
    blocks = by_turn.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"b{h}") for h in ("h1", "h2")])
    within = Window.partitionBy("conv_id", "block").orderBy("turn")
    prefixes = (by_turn.select("conv_id", "block", "turn", *running(within)).join(starts, ["conv_id", "block"])
                .select("conv_id", "turn", *[F.col(h).bitwiseXOR(F.col(f"b{h}")).alias(h) for h in ("h1", "h2")]))
    last = by_turn.groupBy("conv_id").agg(F.max("turn").alias("last"))
    prefixes = stage(prefixes.join(last, "conv_id"))
    whole = prefixes.where("turn <=> last").groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    proper = prefixes.where("turn < last or (turn is null and last is not null)").select("h1", "h2").distinct()
    return whole.join(proper, ["h1", "h2"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text`` of each of the longest conversations.

    A part holds up to ``TURNS`` turns; the text of a conversation is that of its parts in order.
    Marks that roles or texts contain are written apart, so no text can pass for a turn of its own.
    Several texts for one turn follow each other in alphabetical order. An empty table gives no rows.
    """
    before, between, after = template.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    said = lambda column: F.replace(F.coalesce(column, F.lit("")), F.lit(MARK), F.lit(WRITTEN_MARK))
    shown = F.concat(F.lit(before), said("role"), F.lit(between), said("text"), F.lit(after))
    rows = (turns.select("conv_id", "turn", "role", "text").distinct()
            .join(longest_conversations(turns), "conv_id", "left_semi"))
    parts = rows.groupBy("conv_id", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", shown.alias("shown")))).alias("turns"))
    return parts.select("conv_id", "part", F.size("turns").alias("n_turns"),
                        F.array_join(F.col("turns.shown"), "").alias("text"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The longest logged conversations, rendered for training."""
    return render_conversations(spark.read.parquet(f"{source_dir}/conversations.parquet"))
