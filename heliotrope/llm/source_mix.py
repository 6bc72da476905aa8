"""Mixing the sources of a corpus to target weights.

Sources get their targets in words by weight, at most ``MOST_REPEATS`` times
what they have.  Each source's documents are dealt by hash into blocks, and the
blocks into a random order.  A source is read through whole as often as its
target allows; the rest comes from a last pass that ends within one block.

A splitting tree shares the blocks out: from the root, which has each source's
exact number of blocks, every node halves its blocks among its children, with the
numbers by source drawn from the multivariate hypergeometric distribution.  The
leaves are output shards.  Each takes its own run of every source's blocks and is
shuffled by itself.  All random choices are hashes, so reruns agree.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotrope.session import run_dir, write_table

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
BLOCKS = 1024  # for each source
SHARD_WORDS = 2_000_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, words; one row each) with ``target`` and ``place``.

    Weights repeat over the sources by code point, null last.  Targets add up
    to the words of all sources; what a source can't take is shared among the
    others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sources.withColumn("place", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    rows = rows.withColumns({"weight": weight, "most": (F.col("words") * most).cast("double")})
    # In order of the level at which sources fill up, the first that doesn't sets the level.
    fills = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = F.coalesce(F.sum("most").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("words").over(everything) - before) / weights_left)
    # Levels rise up to that source and fall after it.
    rows = rows.withColumn("level", F.max("level").over(everything))
    return rows.withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("most"))).select(
        *sources.columns, "place", "target")


def hypergeometric(marked: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` out of ``total`` are among the ``marked`` ones, for a uniform ``chance``.

    Walks outwards from the most likely number, as far as doubles can tell."""
    k, t, n = (c.cast("double") for c in (marked, total, drawn))
    mode = F.floor((n + 1) * (k + 1) / (t + 2)).cast("double")
    reach = F.ceil(F.lit(10.0) * F.sqrt(F.greatest(F.lit(0.0), n * k * (t - k) * (t - n)) / (t * t * F.greatest(t - 1, F.lit(1.0)))) + 10)
    low = F.greatest(F.lit(0.0), n + k - t, mode - reach)
    high = F.least(n, k, mode + reach)
    up = F.when(high > mode, F.sequence(F.lit(1).cast("long"), (high - mode).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    down = F.when(mode > low, F.sequence(F.lit(1).cast("long"), (mode - low).cast("long"))).otherwise(F.array().cast("array<bigint>"))

    def rise(p: Column, i: Column) -> Column:
        x = mode + i
        return p * (k - x + 1) * (n - x + 1) / (x * (t - k - n + x))

    def fall(p: Column, i: Column) -> Column:
        x = mode - i
        return p * (x + 1) * (t - k - n + x + 1) / ((k - x) * (n - x))

    def walk(start: Column, steps: Column, ratio, sign: int) -> Column:
        """Add up likelihoods; ``x`` stops where ``goal`` is reached."""
        return F.aggregate(steps, start, lambda s, i: F.struct(
            ratio(s["p"], i).alias("p"), (s["sum"] + ratio(s["p"], i)).alias("sum"),
            F.when(s["sum"] < s["goal"], mode + i * sign).otherwise(s["x"]).alias("x"), s["goal"].alias("goal")))

    def both(goal: Column) -> Column:
        # ``goal`` and the first walk lie in the state, so that each is worked out once.
        start = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), mode.alias("x"), goal.alias("goal"))
        again = F.transform(F.array(walk(start, up, rise, 1)), lambda s: F.struct(
            F.lit(1.0).alias("p"), s["sum"].alias("sum"), s["x"].alias("x"), s["goal"].alias("goal")))[0]
        return walk(again, down, fall, -1)

    return F.when(t > 0, both(chance * both(F.lit(0.0))["sum"])["x"]).otherwise(0.0).cast("long")


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on ``parts`` alone."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) + 0.5) / (1 << 52)


def split_quotas(quotas: DataFrame, depth: int) -> DataFrame:
    """(shard, quotas) for 2^``depth`` shards from one row of ``quotas``, an array of blocks by source."""
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), F.col("quotas").cast("array<bigint>").alias("quotas"))
    for level in range(depth):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        nodes = nodes.withColumn("total", total).withColumn("half", F.floor((F.col("total") + F.col("shard") % 2) / 2))
        start = F.struct(F.col("total").alias("total"), F.col("half").alias("need"), F.array().cast("array<bigint>").alias("left"))

        def draw(s: Column, q: Column) -> Column:
            x = hypergeometric(q, s["total"], s["need"], _chance(F.col("shard"), F.size(s["left"]), F.lit(level)))
            return F.transform(F.array(x), lambda x: F.struct(
                (s["total"] - q).alias("total"), (s["need"] - x).alias("need"), F.concat(s["left"], F.array(x)).alias("left")))[0]

        nodes = nodes.withColumn("left", F.aggregate("quotas", start, draw)["left"])
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        children = F.array(F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
                           F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("quotas")))
        nodes = nodes.select(F.inline(children))
    return nodes


def plan_mix(texts: DataFrame, source_col: str = "source", text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """``texts`` with ``_size``, ``_source_size``, ``_target``, ``_shards`` and ``_order``.

    ``_shards`` lists the output shard of each copy that the mix takes of the
    row, none to ``MOST_REPEATS``.  A null text has no words.  Repeated rows
    are rows of their own.
    """
    folder = run_dir(texts.sparkSession, "mix")
    # A null source is a source too.
    name = F.when(F.col(source_col).isNotNull(), F.concat(F.lit("="), F.col(source_col).cast("string"))).otherwise("")
    order = F.xxhash64(*[F.col(f"`{c}`") for c, kind in texts.dtypes if not kind.startswith("map")])
    rows = texts.withColumns({
        "_source": name, "_order": order, "_block": F.pmod(order, F.lit(BLOCKS)),
        "_size": F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")})
    blocks = write_table(rows.groupBy("_source", "_block").agg(F.sum("_size").alias("words")), f"{folder}/blocks")

    sources = blocks.groupBy("_source").agg(F.sum("words").alias("words"), F.count("*").alias("blocks")).select(
        "_source", F.when(F.col("_source") != "", F.expr("substring(_source, 2)")).alias("source"), "words", "blocks")
    targets = source_targets(sources).withColumn("passes", F.when(
        F.col("words") > 0, F.least(F.floor(F.col("target") / F.col("words")), F.lit(MOST_REPEATS))).otherwise(0))
    targets = write_table(targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("words")), f"{folder}/targets")

    # Blocks of a source in random order; ``cut`` is what the last pass may still take of the block it ends in.
    shuffled = Window.partitionBy("_source").orderBy(F.xxhash64("_source", "_block"), "_block")
    before = F.coalesce(F.sum("words").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = blocks.withColumns({"at": F.row_number().over(shuffled) - 1, "before": before}).join(
        targets.select("_source", "place", "passes", "rest", "target", F.col("blocks").alias("n"), F.col("words").alias("_source_size")), "_source")
    left = F.col("rest") - F.col("before")
    dealt = dealt.withColumns({
        "cut": F.when((left > 0) & (left < F.col("words")), left),
        "draws": (F.col("passes") + F.when((left > 0) & (F.col("words") > 0), 1).otherwise(0)).cast("int")})
    dealt = write_table(dealt, f"{folder}/dealt")

    quotas = dealt.groupBy("place").agg(F.sum("draws").alias("quota"))
    quotas = quotas.agg(F.array_sort(F.collect_list(F.struct("place", "quota")))["quota"].alias("quotas"))
    words = targets.agg(F.sum("target")).first()[0] or 0
    shards = write_table(split_quotas(quotas, max(0, math.ceil(math.log2(max(1, words / shard_words))))), f"{folder}/shards")

    # Each shard takes the next run of a source's draws: pass by pass, in the order of its blocks.
    runs = shards.select("shard", F.posexplode("quotas").alias("place", "quota")).filter("quota > 0")
    so_far = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("place", F.coalesce(F.sum("quota").over(so_far), F.lit(0)).alias("turn"), "shard",
                       F.lit(None).cast("string").alias("_source"), F.lit(None).cast("long").alias("_block"))
    draws = dealt.filter("draws > 0").select(
        "place", "_source", "_block", "n", "at", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)).alias("pass")).select(
        "place", (F.col("pass") * F.col("n") + F.col("at")).alias("turn"), F.lit(None).cast("long").alias("shard"), "_source", "_block")
    # Blocks without words are never drawn in the last pass, so turns are numbered anew.
    in_turn = Window.partitionBy("place").orderBy("turn")
    draws = draws.withColumn("turn", F.row_number().over(in_turn) - 1)
    both = runs.unionByName(draws)
    reached = Window.partitionBy("place").orderBy("turn", F.col("shard").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    shared = both.withColumn("shard", F.last("shard", ignorenulls=True).over(reached)).filter("_block is not null")
    shared = shared.groupBy("_source", "_block").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("turn", "shard"))), lambda s: s["shard"]).alias("_shards"))
    plan = write_table(dealt.select("_source", "_block", "_source_size", F.col("target").alias("_target"), "cut").join(
        shared, ["_source", "_block"], "left"), f"{folder}/plan")

    planned = rows.join(plan.hint("shuffle_hash"), ["_source", "_block"])
    # In the block where a source's last pass ends, documents are taken up to the nearest word count.
    inside = Window.partitionBy("_source").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    ended = rows.select("_source", "_block", "_order", "_size").join(
        F.broadcast(plan.filter("cut is not null").select("_source", "_block", "cut")), ["_source", "_block"])  # one row a source
    ended = ended.withColumn("before", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    over = ended.filter(F.col("before") + F.col("_size") / 2 > F.col("cut")).groupBy("_source").agg(F.min("_order").alias("_end"))
    planned = planned.join(F.broadcast(over), "_source", "left")  # one row a source at most
    stops = F.col("cut").isNotNull() & (F.col("_order") >= F.col("_end"))
    shards_of = F.coalesce("_shards", F.array().cast("array<bigint>"))
    return planned.withColumn("_shards", F.when(stops, F.slice(shards_of, 1, F.greatest(F.size(shards_of) - 1, F.lit(0)))).otherwise(
        shards_of)).drop("_source", "_block", "cut", "_end")


def mix_sources(texts: DataFrame, source_col: str = "source", text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mix itself: rows of ``texts``, each as often as the mix takes it.

    Rows of one output shard lie together, in random order.  Columns are those
    of ``texts``."""
    planned = plan_mix(texts, source_col, text_col, shard_words)
    copies = planned.select(*[F.col(f"`{c}`") for c in texts.columns], "_order", F.posexplode("_shards").alias("_copy", "_shard"))
    return copies.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64("_order", "_copy")).select(
        *[F.col(f"`{c}`") for c in texts.columns])
