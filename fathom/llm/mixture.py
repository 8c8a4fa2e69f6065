"""Mix documents of many sources into shards, each source to its target share.

Sources are measured in words and cut into blocks of consecutive words. A source's target says how
many of its words the mixture takes; a target above the source's size repeats it. A splitting tree
then deals the blocks to output shards: starting with all blocks in one node, every node passes
half of them to each child, and how many of each source go left is drawn from the multivariate
hypergeometric distribution, as if all blocks had been shuffled. So every shard gets an exact number of
blocks, near the overall proportions. Each shard draws its blocks from a random order of the
source's blocks, from where the shard before it stopped, and shuffles them locally.

All random choices are hashes of the seed and the documents, so reruns agree, also when the files
are split in another way. Null texts and texts without words have size 0 and are never drawn;
sources may be null, which is a source too.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.session import ScratchTables
from fathom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
#: Ranges of the random order that are ranked apart, so that no source is ordered in one task.
RANGES_BITS = 12
#: Levels of the splitting tree after which its nodes are spread over the tasks again.
SPREAD_LEVELS = 6


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take of each source: source, source_size and target.

    ``sized`` has the columns source and size. Sources in the order of their names, null last,
    weigh ``weights`` in turn and share the sum of all sizes. No target exceeds
    ``MOST_REPEATS`` times its source's size: beyond that, the others share the excess by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    most = F.col("source_size") * MOST_REPEATS
    # Sources reach their limit in the order of limit by weight. The first that doesn't, once all
    # before it are at theirs, shows what each unit of weight is worth.
    by_limit = Window.orderBy("limit", F.col("source").isNull(), "source")
    before, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spent = F.coalesce(F.sum(most).over(before), F.lit(0))
    weighing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    worth = (F.sum("source_size").over(whole) - spent) / weighing
    reached = sources.withColumn("limit", most / F.col("weight")).withColumn("worth", worth)
    free = F.col("worth") <= F.col("limit")
    worth = F.min_by(F.when(free, F.col("worth")), F.when(free, F.col("limit"))).over(whole)
    target = F.least(most.cast("double"), worth * F.col("weight"))
    return reached.select("source", "source_size", F.coalesce(target, most.cast("double")).alias("target"))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(marked: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among its ``marked`` ones.

    The number is the one whose share of the distribution holds ``chance`` (from 0 to 1). Shares
    are taken relative to the likeliest number, up to where they vanish in double precision.
    """
    real = [c.cast("double") for c in (marked, total, drawn)]
    given = F.struct(*(c.alias(n) for c, n in zip([*real, chance], "kntu", strict=True)))

    def bounds(g: Column) -> Column:
        least, most = F.greatest(F.lit(0.0), g.t - g.n + g.k), F.least(g.k, g.t)
        mode = F.floor((g.t + 1) * (g.k + 1) / (g.n + 2)).cast("double")
        variance = g.t * g.k * (g.n - g.k) * (g.n - g.t) / F.greatest(g.n**3 - g.n**2, F.lit(1.0))
        return F.struct(
            *(g[c].alias(c) for c in "kntu"),
            least.alias("least"),
            most.alias("most"),
            F.least(most, F.greatest(least, mode)).alias("mode"),
            (F.ceil(F.sqrt(variance) * 12) + 12).cast("double").alias("reach"),
        )

    def pick(g: Column) -> Column:
        def up(k: Column) -> Column:
            return (g.k - k) * (g.t - k) / ((k + 1) * (g.n - g.k - g.t + k + 1))

        def down(k: Column) -> Column:
            return k * (g.n - g.k - g.t + k) / ((g.k - k + 1) * (g.t - k + 1))

        def walk(state: Column, steps: Column, ratio, direction: int) -> Column:
            """Go on from the mode; note the number at which the sum of shares passes ``aim``."""

            def step(s: Column, i: Column) -> Column:
                share = s.share * ratio(g.mode + direction * (i - 1))
                passed = s.found.isNull() & (s.sum + share > s.aim)
                return F.struct(
                    share.alias("share"),
                    (s.sum + share).alias("sum"),
                    s.aim.alias("aim"),
                    F.when(passed, g.mode + direction * i).otherwise(s.found).alias("found"),
                )

            numbers = F.when(steps >= 1, F.sequence(F.lit(1), steps.cast("int")))
            return F.aggregate(F.coalesce(numbers, F.array().cast("array<int>")), state, step)

        def both(aim: Column) -> Column:
            start = F.struct(
                F.lit(1.0).alias("share"),
                F.lit(1.0).alias("sum"),
                aim.alias("aim"),
                F.when(aim < 1, g.mode).alias("found"),
            )
            above = walk(start, F.least(g.most - g.mode, g.reach), up, 1)
            return _bind(
                above,
                lambda s: walk(
                    F.struct(F.lit(1.0).alias("share"), *(s[c].alias(c) for c in ("sum", "aim", "found"))),
                    F.least(g.mode - g.least, g.reach),
                    down,
                    -1,
                ),
            )

        every = both(F.lit(float("inf")))["sum"]
        return F.coalesce(_bind(g.u * every, both)["found"], g.mode).cast("long")

    return _bind(given, lambda g: _bind(bounds(g), pick))


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that hashes of ``parts`` decide."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _deal(seed: int, level: int) -> Callable[[Column, Column], Column]:
    """The step that draws how many blocks of one more source go to the left child."""

    def step(state: Column, s: Column) -> Column:
        chance = _chance(F.lit(seed), F.lit(level), F.col("shard"), s.key)
        return _bind(
            hypergeometric(s.blocks, state.rest, state.wanted, chance),
            lambda n: F.struct(
                (state.rest - s.blocks).alias("rest"),
                (state.wanted - n).alias("wanted"),
                F.array_append(state.left, n).alias("left"),
            ),
        )

    return step


def split_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal blocks to 2 ** ``depth`` shards: shard, key and the number of blocks, where any.

    ``quotas`` has the columns key and blocks. Shards differ by one block at most. ``start`` counts
    the source's blocks in the shards before, ``width`` is the mean over all shards, rounded up.
    """
    width = F.ceil(F.col("blocks") / (1 << depth)).alias("width")
    source = F.struct("key", "blocks", F.lit(0).cast("long").alias("start"), width)
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(source)).alias("sources"))
    nodes = nodes.select(F.lit(0).cast("long").alias("shard"), "sources")
    for level in range(depth):
        total = F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + s.blocks)
        start = F.struct(
            total.alias("rest"),
            F.floor(total / 2).cast("long").alias("wanted"),
            F.array().cast("array<bigint>").alias("left"),
        )

        dealt = nodes.withColumn("left", F.aggregate("sources", start, _deal(seed, level))["left"])

        def child(side: int) -> Column:
            def part(s: Column, i: Column) -> Column:
                left = F.get("left", i)
                return F.struct(
                    s.key.alias("key"),
                    (s.blocks - left if side else left).alias("blocks"),
                    (s.start + left if side else s.start).alias("start"),
                    s.width.alias("width"),
                )

            return F.struct(
                (F.col("shard") * 2 + side).alias("shard"),
                F.transform("sources", part).alias("sources"),
            )

        nodes = dealt.select(F.inline(F.array(child(0), child(1))))
        if level % SPREAD_LEVELS == SPREAD_LEVELS - 1:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", F.inline("sources")).where("blocks > 0")


def mix(
    sized: DataFrame, targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Draw the mixture: one row for each block taken.

    ``sized`` has a unique ``row`` (long) for each document, source, size and ``mark``, a hash of the
    document that decides where it comes in the random order; ``targets`` is as ``source_targets``
    returns it. Returns row, shard, position in the shard, first_word (from 1) and words. The last
    block of a source is cut where its target is reached.
    """
    tables = ScratchTables(sized.sparkSession, "mixture")
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key")
    order = F.xxhash64(F.lit(seed), "mark", "block")
    goal = F.round("target").cast("long")
    sources = targets.where("source_size > 0").select(
        key,
        F.floor(goal / F.col("source_size")).cast("long").alias("rounds"),
        (goal % F.col("source_size")).alias("rest"),
    )
    last = F.floor((F.col("size") - 1) / block_words)
    blocks = (
        sized.where("size > 0")
        .select("row", "mark", "size", key, F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
        .withColumn("order", order)
        .select(
            "row",
            "mark",
            "key",
            "order",
            (F.col("block") * block_words + 1).alias("first_word"),
            F.least(F.lit(block_words), F.col("size") - F.col("block") * block_words).alias("words"),
            F.shiftright("order", 64 - RANGES_BITS).alias("range"),
        )
    )
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = blocks.groupBy("key", "range").agg(F.count("*").alias("n"), F.sum("words").alias("w"))
    ranges = ranges.select(
        "key",
        "range",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("blocks_before"),
        F.coalesce(F.sum("w").over(before), F.lit(0)).alias("words_before"),
        F.sum("n").over(Window.partitionBy("key")).alias("in_source"),
    ).join(sources, "key")
    inside = Window.partitionBy("key", "range").orderBy("order", "mark", "row", "first_word")
    ranked = blocks.join(ranges, ["key", "range"]).select(
        "*",
        (F.col("blocks_before") + F.row_number().over(inside) - 1).alias("rank"),
        (F.col("words_before") + F.sum("words").over(inside) - F.col("words")).alias("start"),
    )
    left = F.col("rest") - F.col("start")
    rounds = F.col("rounds") - F.when(left > 0, 0).otherwise(1)
    draws = tables.cut(
        ranked.where(rounds >= 0)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), rounds)).alias("round"))
        .select(
            "row",
            "key",
            "first_word",
            F.when(F.col("round") < F.col("rounds"), F.col("words"))
            .otherwise(F.least("words", left))
            .alias("words"),
            (F.col("round") * F.col("in_source") + F.col("rank")).alias("number"),
        )
    )
    quotas = tables.cut(draws.groupBy("key").agg(F.count("*").alias("blocks")))
    total = quotas.agg(F.sum("blocks")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total) / SHARD_BLOCKS)))
    end = (F.col("start") + F.col("blocks")).alias("end")
    shares = tables.cut(split_quotas(quotas, depth, seed).select("shard", "key", "start", end, "width"))
    # Shards and draws meet in slots as wide as a mean share of the source.
    first, final = (F.floor(c / F.col("width")) for c in (F.col("start"), F.col("end") - 1))
    slots = shares.withColumn("slot", F.explode(F.sequence(first, final)))
    widths = quotas.select("key", F.ceil(F.col("blocks") / (1 << depth)).alias("width"))
    dealt = (
        draws.join(widths, "key")
        .withColumn("slot", F.floor(F.col("number") / F.col("width")))
        .drop("width")
        .join(slots, ["key", "slot"])
        .where((F.col("number") >= F.col("start")) & (F.col("number") < F.col("end")))
    )
    shuffled = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "key", "number"), "key", "number"
    )
    position = F.row_number().over(shuffled).alias("position")
    return dealt.select("row", "shard", position, "first_word", "words")


def document_mark() -> Column:
    """A hash that tells documents apart: rows that share it are copies in all that a mixture reads."""
    return F.xxhash64("doc_id", "source", "text").alias("mark")


def mixture_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture of ``docs`` itself: a row for each block, with its text.

    ``docs`` has the columns doc_id, text and source. Its other columns come along, but for
    ``n_chars``; ``shard`` and ``position`` say where a block goes, ``first_word`` where it starts in
    its document, and columns of ``docs`` with these three names are replaced. White space inside a
    block stays as it is.
    """
    tables = ScratchTables(docs.sparkSession, "mixture-texts")
    numbered = tables.cut(docs.withColumn("__row", F.monotonically_increasing_id()))
    sized = tables.cut(
        numbered.select(F.col("__row").alias("row"), document_mark(), "source", word_count(F.col("text")).alias("size"))
    )
    drawn = mix(sized, source_targets(sized), seed)
    place = F.struct("shard", "position", "first_word", "words")
    places = drawn.groupBy(F.col("row").alias("__row")).agg(F.collect_list(place).alias("__places"))
    space, other = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
    words = F.split(F.regexp_replace("text", f"^{space}+", ""), f"(?<={space})(?={other})")
    block = F.slice("__words", F.col("__place.first_word").cast("int"), F.col("__place.words").cast("int"))
    return (
        numbered.join(places, "__row")
        .withColumn("__words", words)
        .withColumn("__place", F.explode("__places"))
        .select(
            *(c for c in docs.columns if c not in ("text", "n_chars", "shard", "position", "first_word")),
            "__place.shard",
            "__place.position",
            "__place.first_word",
            F.array_join(block, "").alias("text"),
        )
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    tables = ScratchTables(spark, "mixture-plan")
    sized = tables.cut(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_mark(),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
        )
    )
    targets = tables.cut(source_targets(sized))
    taken = mix(sized.drop("doc_id"), targets).groupBy("row").agg(F.sum("words").alias("taken"))
    named = targets.withColumnRenamed("source", "__source")
    return (
        sized.join(named, F.col("source").eqNullSafe(F.col("__source")))
        .join(taken, "row", "left")
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        )
    )
