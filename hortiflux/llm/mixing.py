"""Mix sources to target weights by entropy balancing.

Among all document rates that meet every source's token target, the chosen ones
stay closest to "take each document once" in relative entropy.  The convex dual
has one multiplier per source; a document's rate is the exponential of that
multiplier times its size, so a source is brought up or down mostly by its long
documents and its short ones stay.  Newton's method finds the multipliers from
the number of documents of each source and size.  The rates are then rounded to
whole copies so that each source's total stays near its target.  Everything
runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hortiflux.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 64
_CLOSE = 1e-9
_RANKED_TOGETHER = 20_000  # documents of one size and source that are ranked in one group


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, cap: float) -> DataFrame:
    """Share the sum of ``source_size`` by ``weight``, no source above ``cap`` times its size.

    What a capped source cannot take goes to the others by weight.  The level
    at which the shares balance is found in one pass over the sources, ordered
    by how soon they reach their cap.
    """
    limit = F.col("source_size") * F.lit(float(cap))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (sources.withColumn("full_at", limit / F.col("weight"))
              .withColumn("spent", F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(everything) - F.col("spent")) / F.col("open_weight")))
    chosen = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.coalesce(F.least(limit, F.col("weight") * chosen), limit).alias("target"))


def balanced_rates(groups: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Add each source's target and each size's rate to ``groups`` (source, size, n).

    A document's rate is exp(m * size), at most ``cap``.  The multiplier m of its
    source makes the rates meet the source's target; all multipliers are found
    together by Newton steps on the logarithm of what each source takes.  A step
    that leaves the bounds known so far is replaced by their middle.
    """
    words = groups.where("size > 0")
    least = words.groupBy("source").agg(F.min("size").alias("least")).withColumnRenamed("source", "with_size")
    far = F.col("least")
    duals = (targets.join(least, F.col("source").eqNullSafe(F.col("with_size"))).select(
        F.col("source").alias("of"), "source_size", "target",
        F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / far).alias("low"),
        F.when(F.col("target") > F.col("source_size"), F.log(F.lit(float(cap))) / far).otherwise(0.0).alias("high"),
        F.when(F.col("target") >= F.col("source_size") * F.lit(cap * (1 - _CLOSE)), F.log(F.lit(float(cap))) / far).otherwise(0.0).alias("m"),
        F.lit(False).alias("done")))
    rate = F.least(F.lit(float(cap)), F.exp(F.col("m") * F.col("size")))
    for _ in range(_STEPS):
        taken = (words.join(duals, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate)
                 .groupBy("of", "source_size", "target", "low", "high", "m").agg(
                     F.sum(F.col("n") * F.col("size") * F.col("rate")).alias("taken"),
                     F.sum(F.when(F.col("rate") < cap, F.col("n") * F.col("size") * F.col("size") * F.col("rate")).otherwise(0.0)).alias("slope")))
        off = taken.withColumn("off", F.log(F.col("taken") / F.col("target"))).withColumns({
            "low": F.when(F.col("off") < 0, F.col("m")).otherwise(F.col("low")),
            "high": F.when(F.col("off") > 0, F.col("m")).otherwise(F.col("high"))})
        newton = F.col("m") - F.col("off") * F.try_divide("taken", "slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        done = (F.abs("off") < _CLOSE) | (F.col("high") - F.col("low") <= _CLOSE * F.abs("m"))
        duals = written(off.select("of", "source_size", "target", "low", "high", F.when(done, F.col("m")).when(inside, newton).otherwise(
            (F.col("low") + F.col("high")) / 2).alias("m"), done.alias("done")), "multipliers")
        if duals.where("NOT done").isEmpty():
            break
    all_targets = targets.select(F.col("source").alias("of"), "source_size", "target")
    multipliers = duals.select(F.col("of").alias("tilted"), "m")
    return (groups.join(all_targets, F.col("source").eqNullSafe(F.col("of")))
            .join(multipliers, F.col("source").eqNullSafe(F.col("tilted")), "left")
            .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0)).drop("of", "tilted", "m"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: int = 3,
                key: str = "doc_id") -> DataFrame:
    """Copies per document that bring every source near its weighted share of all words.

    Sources in code-point order, null last, weigh ``weights`` in turn.  Returns
    ``key``, source, size (words), source_size, target, rate, copies (0 to
    ``cap``) and taken (size * copies).  A null or empty text has size 0 and takes
    nothing; equal rows are equally treated up to one copy; an empty table gives
    an empty result.  Which of the equal-sized documents get the extra copy
    follows a hash of ``key``, so reruns agree.  Other columns are not read.
    """
    sized = written(docs.select(F.col(key).alias("key"), "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    groups = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    ranked = (groups.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    targets = capped_targets(ranked.withColumn("weight", weight), cap)
    rated = written(balanced_rates(groups, written(targets, "targets"), cap), "rates")

    # Round group totals along the order of size: the running error stays below one document.
    by_size = Window.partitionBy("source").orderBy("size")
    whole = Window.partitionBy("source")
    running = F.sum(F.col("n") * F.col("rate")).over(by_size)
    rounded = (rated.withColumn("running", F.floor(running + 0.5))
               .withColumn("copies", F.col("running") - F.coalesce(F.lag("running").over(by_size), F.lit(0)))
               .withColumn("copies", F.greatest(F.lit(0), F.least(F.col("copies"), F.col("n") * cap)))
               .withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)))
    # Make up for what is left with the shortest documents, one copy more or less each.
    room = F.when(F.col("missing") > 0, F.least(F.col("n") * cap - F.col("copies"), F.col("n"))).otherwise(
        F.least(F.col("copies"), F.col("n")))
    rounded = (rounded.withColumn("room", room)
               .withColumn("before", F.sum(F.col("room") * F.col("size")).over(by_size) - F.col("room") * F.col("size"))
               .withColumn("change", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(
                   F.col("room"), F.floor((F.abs("missing") - F.col("before")) / F.col("size"))))).otherwise(0))
               .withColumn("copies", F.col("copies") + F.signum("missing").cast("long") * F.col("change")))

    # Hand each group's copies to its documents; large groups are ranked in hashed parts.
    part = F.pmod(F.xxhash64("key", F.lit("part")), 1 + F.floor(F.col("n") / _RANKED_TOGETHER))
    shared = written(
        sized.withColumnsRenamed({"source": "doc_source", "size": "doc_size"})
        .join(rounded.select("source", "size", "n", "copies", "source_size", "target", "rate"),
              F.col("doc_source").eqNullSafe(F.col("source")) & (F.col("doc_size") == F.col("size")))
        .drop("doc_source", "doc_size").withColumn("part", part), "mix-copies")
    in_order = Window.partitionBy("source", "size").orderBy("part")
    offsets = (shared.groupBy("source", "size", "part").agg(F.count("*").alias("in_part"))
               .withColumn("offset", F.sum("in_part").over(in_order) - F.col("in_part"))
               .where("offset > 0").select(F.col("source").alias("of"), F.col("size").alias("with"), F.col("part").alias("at"), "offset"))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("key"), "key"))
    copies = F.floor(F.col("copies") / F.col("n")) + (
        F.coalesce("offset", F.lit(0)) + F.col("place") <= F.col("copies") % F.col("n")).cast("long")
    return (shared.withColumn("place", place)
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("with"))
                  & (F.col("part") == F.col("at")), "left")
            .withColumn("copies", copies)
            .select(F.col("key").alias(key), "source", "size", "source_size", "target", "rate", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
