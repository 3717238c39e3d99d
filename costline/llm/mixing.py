"""Mixing sources to target weights.

Sources are weighted by their share of all tokens raised to an exponent between
0 (all alike) and 1 (as they come). The exponent is the smallest that keeps the
weights' entropy and the most repeated source within their limits; if none does,
that is an error. Without a ``budget`` of tokens the mixture has the fewest at which
every document comes at least once.

To realise the weights, each source's documents are dealt into blocks. An epoch
is a permutation of the blocks, and a source runs through epochs until its share
of the budget is used up, to the nearest block. Only sums over blocks are
ordered; documents stay where they are.

Documents without tokens come once. A NULL source is a source like any other.
Repeated rows are dealt to the same block and so come equally often.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from costline.llm.bpe_codec import BpeCodec
from costline.sources.snapshots import snapshot_path, write_snapshot

TRIED = 16  # exponents tried at once; each pass narrows the interval as much
PASSES = 5


def find_exponent(sources: DataFrame, max_repeats: float, max_entropy: float | None = None, size: float | None = None) -> float:
    """The smallest exponent within the limits, for sources with ``share`` of all tokens.

    The mixture has ``size`` times as many tokens as the sources; without a size,
    as many as let the largest source come once. With weights proportional to
    share ** a, the smallest source is repeated most.
    """
    def repeats(r) -> float:
        return (r.most / r.least) ** (1 - r.a) if size is None else size * r.least ** (r.a - 1) / r.z

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / TRIED for k in range(TRIED)] + [high]
        power = F.pow("share", F.col("a"))
        sums = (sources.select("share", F.explode(F.array(*map(F.lit, tried))).alias("a")).groupBy("a")
                .agg(F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("s"),
                     F.max("share").alias("most"), F.min("share").alias("least")).orderBy("a").collect())
        fits = [r.a for r in sums if repeats(r) <= max_repeats * (1 + 1e-9)
                and (max_entropy is None or math.log(r.z) - r.a * r.s / r.z <= max_entropy + 1e-9)]
        if sums and not fits:
            raise ValueError("no weights keep within these limits: even the sources as they come have a higher entropy or too few tokens")
        high = min(fits, default=1.0)
        low = max([a for a in tried if a < high], default=high)
        if high == low:
            break
    return high


def mix(docs: DataFrame, max_repeats: float = 1.5, max_entropy: float | None = None, budget: int | None = None, blocks: int = 256, seed: int = 0,
        tokenizer: str | None = None, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` packed as ``row``, once for each time a document comes, with ``epoch`` and ``place``.

    ``place``, from 0 to 1, is where the document comes in the whole mixture:
    sorted by it, sources alternate by their ``weight`` all the way.
    """
    spark = docs.sparkSession
    dealt = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"),
                        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col)), F.lit(blocks)).cast("int").alias("block"))
    tokens = BpeCodec(spark, tokenizer).count(F.col(f"row.`{text_col}`"))
    held = write_snapshot(dealt.select("of", "block", tokens.alias("tokens")).groupBy("of", "block").agg(F.sum("tokens").alias("tokens")),
                          snapshot_path(spark, "mixing-blocks"))
    totals = held.groupBy("of").agg(F.sum("tokens").alias("total"))
    corpus = max(held.agg(F.sum("tokens")).first()[0] or 0, 1)
    share = F.col("total") / F.lit(corpus)
    shares = totals.where("total > 0").withColumn("share", share)
    exponent = find_exponent(shares, max_repeats, max_entropy, budget and budget / corpus)
    largest, powers = shares.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    weight = F.pow(share, F.lit(exponent)) / F.lit(powers or 1.0)
    repeats = F.pow(F.lit(largest or 1.0) / share, F.lit(1 - exponent)) if budget is None else weight * budget / F.col("total")
    planned = totals.withColumns({"repeats": F.when(F.col("total") > 0, repeats).otherwise(1.0), "weight": weight})

    # At most ``blocks`` rows in a window's group, however large the source is.
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    turns = (held.join(planned, held.of.eqNullSafe(planned.of)).drop(planned.of).withColumnRenamed("of", "source")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
             .withColumns({"used": F.sum("tokens").over(order) - F.col("tokens") / 2, "turn": F.row_number().over(order)})
             .where((F.col("epoch") + 1 <= F.col("repeats")) | (F.col("used") <= (F.col("repeats") - F.col("epoch")) * F.col("total")))
             .withColumns({"turn": F.row_number().over(Window.partitionBy("source").orderBy("epoch", "turn")),
                           "turns": F.count("*").over(Window.partitionBy("source"))}))
    plan = write_snapshot(
        turns.groupBy("source", F.col("block").alias("from")).agg(
            F.first("weight").alias("weight"), F.collect_list(F.struct("epoch", "turn", "turns")).alias("times")),
        snapshot_path(spark, "mixing-plan"))
    within = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(f"row.`{id_col}`"), "time.epoch"), F.lit(1 << 30)) / F.lit(1 << 30)
    return (dealt.join(plan, dealt.of.eqNullSafe(plan.source) & (dealt.block == plan["from"]))
            .select("row", "weight", F.explode("times").alias("time"))
            .select("row", "weight", "time.epoch",
                    ((F.col("time.turn") - 1 + within) / F.col("time.turns")).alias("place")))
