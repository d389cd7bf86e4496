"""Mixing document sources to target weights by Sainte-Laguë apportionment.

Everything here is DataFrame operations. The words to take are dealt in equal blocks:
first to the sources, then to the shards of each source, both times to the highest
quotients ``claim / (2 * blocks already given + 1)``. A shard takes its blocks from its
documents in an order drawn from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.staging import staged

WORD_RUN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null: runs without space, tab or line breaks."""
    return F.coalesce(F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w"))
                      - F.when(text.rlike(r"^[\x20\x09-\x0D]"), F.length(F.regexp_extract(
                          text, r"^[\x20\x09-\x0D]+", 0))).otherwise(0), F.lit(0)).cast("long")


def apportion(claims: DataFrame, group: list[str], claim: str, seats: str,
              tie: list[Column]) -> DataFrame:
    """Deal ``seats`` (constant within a group) to the rows of each group by their claims.

    This is Sainte-Laguë's rule in closed form. With s seats, n rows and claims that sum to
    c, a divisor of c / (s - n / 2) gives too few seats and one of c / (s + n / 2) too many,
    so only the few seats between the two are ranked by quotient; ``tie`` orders equal
    quotients. Adds ``quota``. Groups without any claim get none.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count("*").over(whole), F.sum(claim).over(whole)
    counted = claims.withColumns({"_n": n, "_sum": total})
    at = lambda seats_wanted: F.floor(F.col(claim) / F.col("_sum") * seats_wanted + 0.5)
    low = F.greatest(at(F.col(seats) - F.col("_n") / 2) - 1, F.lit(0))
    high = at(F.col(seats) + F.col("_n") / 2) + 1
    live = F.col("_sum") > 0
    ranged = (counted.withColumn("_low", F.when(live, low).otherwise(0).cast("long"))
              .withColumn("_high", F.when(live & (F.col(claim) > 0), high)
                          .otherwise(F.col("_low")).cast("long"))
              .withColumn("_left", F.col(seats) - F.sum("_low").over(whole)))
    seat = (ranged.where("_high > _low")
            .withColumn("_seat", F.explode(F.sequence("_low", F.col("_high") - 1)))
            .withColumn("_rank", F.row_number().over(whole.orderBy(
                F.desc(F.col(claim) / (2 * F.col("_seat") + 1)), *tie, "_seat"))))
    names = claims.columns
    won = (seat.groupBy(*names, "_low")
           .agg(F.sum((F.col("_rank") <= F.col("_left")).cast("long")).alias("_won")))
    idle = ranged.where("_high <= _low").select(*names, "_low", F.lit(0).cast("long").alias("_won"))
    return won.unionByName(idle).select(*names, (F.col("_low") + F.col("_won")).alias("quota"))


def source_targets(sources: DataFrame, weights: list[float], max_repeat: int) -> DataFrame:
    """Add ``target``, the words each source should give, to one row per source.

    Sources take the weights in the order of their names, null last, repeating the list.
    Together they give as many words as all sources hold. No target exceeds
    ``max_repeat`` times its source; the excess goes to the others by weight until all
    are below. That is water-filling: in the order of cap / weight, a source is capped as
    long as its cap lies below its share of what the sources before it left.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*(F.lit(float(w)) for w in weights))
    rows = (sources.withColumn("_at", F.row_number().over(names) - 1)
            .withColumn("_weight", F.element_at(pick, (F.col("_at") % len(weights) + 1).cast("int")))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat))))
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), "_at")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("_level", level)
    # the first source below its cap sets the level; later rows wrongly take it as capped,
    # which only lowers theirs
    held = F.max(F.when(F.col("_cap") / F.col("_weight") >= F.col("_level"),
                        F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(held, F.lit(float("inf"))) * F.col("_weight"))
    return rows.select("source", "source_size", "source_docs", target.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float] = (1, 2, 3), max_repeat: int = 3,
                block_words: int = 16, shard_docs: int = 5_000, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Decide how many words of every document enter a mix with the given source weights.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (of its source, see ``source_targets``) and ``taken``. A
    source that gives more than it holds repeats documents, never more than ``max_repeat``
    times; at most one document per shard is taken in part. Equal seeds give equal mixes.

    A null text has size 0 and is never taken; null is a source of its own, after all
    others. Repeated rows count as documents each. An empty table gives no rows. Other
    columns are ignored. A large source is cut into shards of about ``shard_docs``
    documents, so no window holds more than a shard or one small row per source or shard.
    """
    sized = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("source_docs"))
    targets = source_targets(sources, list(weights), max_repeat)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / block_words)
    dealt = apportion(targets.withColumns({"_all": F.lit(0), "_blocks": blocks.cast("long")}),
                      ["_all"], "target", "_blocks", [F.col("source").asc_nulls_last()])
    dealt = staged(dealt.select("source", "source_size", "source_docs", "target",
                                F.col("quota").alias("source_blocks")), "mix-sources")

    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    shards = F.ceil(F.col("source_docs") / shard_docs)
    placed = (sized.join(dealt, sized["source"].eqNullSafe(dealt["source"]))
              .select("doc_id", sized["source"].alias("source"), "size", "source_size", "target",
                      "source_blocks", draw.alias("_draw"), F.pmod(draw, shards).alias("_shard")))
    by_shard = (placed.groupBy("source", "_shard", "source_blocks")
                .agg(F.sum("size").alias("shard_size")))
    quotas = apportion(by_shard, ["source"], "shard_size", "source_blocks", [F.col("_shard")]) \
        .select(F.col("source").alias("_source"), F.col("_shard").alias("_s"), "shard_size",
                F.least(F.col("quota") * block_words,
                        F.col("shard_size") * max_repeat).alias("_words"))
    line = (Window.partitionBy("source", "_shard").orderBy("_draw", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, -1))
    laid = placed.withColumn("_start", F.coalesce(F.sum("size").over(line), F.lit(0)))
    passes = F.floor(F.col("_words") / F.greatest(F.col("shard_size"), F.lit(1)))
    rest = F.col("_words") - passes * F.col("shard_size")
    part = F.least(F.greatest(rest - F.col("_start"), F.lit(0)), F.col("size"))
    return (laid.join(quotas, F.col("source").eqNullSafe(F.col("_source"))
                      & (F.col("_shard") == F.col("_s")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (passes * F.col("size") + part).cast("long").alias("taken")))
