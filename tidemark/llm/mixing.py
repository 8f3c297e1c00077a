"""Mixing sources to target weights along a curriculum whose mixture changes over training.

Sizes are in words. A source has a *target*, the words the mix takes from it, and a *tilt*: over training time 0
to 1 its share of the mix changes linearly from ``1 - tilt`` to ``1 + tilt`` times its mean. Integrated over time
that gives the words asked of the source so far; inverted, the time at which its n-th word is due. A source's
documents follow one another in a fixed random order, again from the start when it runs out, and each copy gets
the time its middle is due.

Everything is DataFrame work. The running total inside a source is added up in slices of its random order, so a
source that holds most of the documents is spread over as many tasks as any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, checkpoint, without

#: No source is taken more often than this.
MAX_REPEATS = 3
#: Slices of a source's random order; each is summed on its own.
SLICES = 4096


def rotating_weights(docs: DataFrame) -> DataFrame:
    """``(source, weight, tilt)``: sources by code point, NULL last, weigh 1, 2, 3 and so on in turn.

    Light sources are tilted to the start of training and heavy ones to its end.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % 3
    return docs.select("source").distinct().select("source", (turn + 1.0).alias("weight"),
                                                   ((turn - 1) * 0.5).alias("tilt"))


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size)``: the size of all sources, shared out by weight.

    No target exceeds ``MAX_REPEATS`` times its source's size; the excess is shared again among the others. In
    order of size per weight the full sources come first, so running totals give the level of the rest.
    """
    room = F.col("source_size") * float(MAX_REPEATS)
    w = (sizes.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
         .withColumn("full_at", room / F.col("weight")))
    everything = Window.partitionBy()  # one row per source
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    w = w.withColumn("level", rest / weight)
    level = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything)
    return (w.withColumn("target", F.least(room, F.coalesce(level, F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "target", "tilt"))


def mixing_plan(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, source)`` of every document with its part in the mix.

    Adds ``size`` (words), ``source_size``, the source's ``target``, ``taken`` (words the mix takes, repeats
    counted) and ``positions`` (the training time of each copy, from 0 to 1; empty for a document left out).
    ``weights(source, weight, tilt)`` has a row for each source, its weight above 0 and its tilt from -1 to 1;
    by default ``rotating_weights``. A source gives copies as long as any fits into its target whole, and once
    more the document that comes nearest to filling what is left. The same input and seed give the same plan, however
    the input is partitioned. ``carry`` names further columns of ``docs`` to keep.
    """
    draw = F.xxhash64("doc_id", F.lit(seed))
    sized = checkpoint(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
                        .alias("size"), draw.alias("draw"),
                        F.pmod(F.shiftright(draw, 40), F.lit(SLICES)).alias("slice"), *carry))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("s"), F.col("slice").alias("i"),
                           F.coalesce(F.sum("slice_size").over(by_source), F.lit(0)).alias("before"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, rotating_weights(sized) if weights is None else weights)
    slices = slices.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    in_slice = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size")
    fit = F.floor((F.col("target") - F.col("end")) / F.col("source_size")) + 1
    placed = checkpoint(
        sized.withColumn("end", F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
              .join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("i")))
              .withColumn("end", F.col("end") + F.col("before"))
              .withColumn("copies", F.when(F.col("target") > 0, F.greatest(F.lit(0), F.least(F.lit(MAX_REPEATS), fit)))
                          .otherwise(0).cast("int"))
              .select("doc_id", "source", "slice", "size", "source_size", "target", "tilt", "end", "copies", *carry))

    middles = F.when(F.col("copies") > 0, F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1), lambda k: F.col("end") - F.col("size") / 2 + k * F.col("source_size"))
        ).otherwise(F.array().cast("array<double>"))
    # Documents with words end at different places of their source's order, so that place names them.
    more = extra_copies(placed).select(F.col("source").alias("s"), F.col("end").alias("at"), "middles")
    return (placed.withColumn("own", middles)
            .join(more, F.col("source").eqNullSafe(F.col("s")) & (F.col("end") == F.col("at")) & (F.col("size") > 0), "left")
            .withColumn("all", F.concat("own", F.coalesce("middles", F.array().cast("array<double>"))))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("all")).alias("taken"),
                    F.transform("all", lambda m: due(m / F.col("target"), F.col("tilt"))).alias("positions"), *carry))


def extra_copies(placed: DataFrame) -> DataFrame:
    """Copies that fill what each source still misses: ``(source, end, middles)`` of the documents to take again.

    The first document that is too long ends a running total, though shorter ones behind it may fit. So copies to spare
    are counted by source and size, and each source's sizes are gone through from the longest down: as many copies of
    a size are taken as fit. What is missing then is less than any document left, and one more copy of the shortest of
    them is taken if that comes nearer to the target. Only sizes below twice what is missing matter, which is less than
    the length of one document, so a source's list is short however many documents it has.
    """
    missing = placed.groupBy(F.col("source").alias("s")).agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing"))
    spare = (placed.where((F.col("copies") < MAX_REPEATS) & (F.col("size") > 0))
             .join(missing, F.col("source").eqNullSafe(F.col("s"))).where(F.col("size") < 2 * F.col("missing"))
             .select("source", "size", "slice", "end", "target", "missing", (MAX_REPEATS - F.col("copies")).alias("spare")))
    counts = spare.groupBy("source", "size", "slice").agg(
        F.sum("spare").alias("n"), F.first("target").alias("target"), F.first("missing").alias("missing"))
    lists = (counts.groupBy("source", "size").agg(F.sum("n").alias("n"), F.first("target").alias("target"),
                                                  F.first("missing").alias("missing"))
             .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"),
                                    F.first("target").alias("target"), F.first("missing").alias("missing")))

    def step(state, x):
        take = F.least(x["n"], F.floor(state["missing"] / x["size"]))
        entry = F.struct(x["size"].alias("size"), take.alias("take"), state["missing"].alias("missing"))
        return F.struct((state["missing"] - take * x["size"]).alias("missing"),
                        F.when(take < x["n"], entry).otherwise(state["left"]).alias("left"),
                        F.when(take > 0, F.array_append(state["taken"], entry)).otherwise(state["taken"]).alias("taken"))

    entry = "struct<size:bigint,take:bigint,missing:double>"
    start = F.struct(F.col("missing").cast("double").alias("missing"), F.lit(None).cast(entry).alias("left"),
                     F.array().cast(f"array<{entry}>").alias("taken"))
    nearer = F.col("x.left.size") < 2 * F.col("x.missing")
    once_more = F.when(nearer, F.array(F.struct(F.col("x.left.size").alias("size"), (F.col("x.left.take") + 1).alias("take"),
                                                F.col("x.left.missing").alias("missing"))))
    entries = F.concat(F.filter("x.taken", lambda e: ~F.coalesce(nearer & (e["size"] == F.col("x.left.size")), F.lit(False))),
                       F.coalesce(once_more, F.array().cast(f"array<{entry}>")))
    chosen = (lists.withColumn("x", F.aggregate("sizes", start, step))
              .select(F.col("source").alias("s"), F.inline(entries)).withColumnRenamed("size", "z"))
    # Which copies of a size: the first in the source's random order, counted in slices of it.
    by_size = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = (counts.select("source", "size", "slice", F.coalesce(F.sum("n").over(by_size), F.lit(0)).alias("before"))
             .join(chosen, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
             .where("before < take").select("s", "z", F.col("slice").alias("i"), "before", "take",
                                            F.col("missing").alias("room")))
    in_slice = Window.partitionBy("source", "size", "slice").orderBy("end").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.least("upto", "take")
    number = F.sequence(F.col("upto") - F.col("spare"), upto - 1)
    return (spare.join(first, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                       & (F.col("slice") == F.col("i")))
            .withColumn("upto", F.col("before") + F.sum("spare").over(in_slice)).where("upto - spare < take")
            .select("source", "end", F.transform(
                number, lambda k: F.col("target") - F.col("room") + (k + 0.5) * F.col("size")).alias("middles")))


def due(used, tilt):
    """The training time at which a source has given the part ``used`` of its target.

    Up to time t it has given ``(1 - tilt) * t + tilt * t * t``, the integral of its share; this is the inverse.
    """
    used, slow = F.least(used, F.lit(1.0)), 1 - tilt
    return F.when(used <= 0, 0.0).otherwise(2 * used / (slow + F.sqrt(slow * slow + 4 * tilt * used)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, in the order of training.

    Returns the columns of ``docs`` and ``position``, the training time from 0 to 1. Files are not read in the order
    they were written in, so sort by it where order matters. Rows with a NULL or repeated id each count for
    themselves; of rows that are equal in every column one text is moved, and the plan's copies of all are made of it.
    """
    docs = without(docs, "position")
    whole = [f"`{c}`" for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    row = docs.withColumn("__row", F.xxhash64(*whole))
    plan = (mixing_plan(row, weights, seed, ("__row",)).where(F.size("positions") > 0)
            .select(F.col("doc_id").alias("__id"), F.col("__row").alias("__same"), "positions"))
    same = (F.col("__row") == F.col("__same")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    return (row.dropDuplicates(["doc_id", "__row"]).join(plan, same)
            .select(*(f"`{c}`" for c in docs.columns), F.explode("positions").alias("position"))
            .sort("position", "doc_id"))


def source_mix(spark, root: str) -> DataFrame:
    """Every document's part in a mix of all sources, in training order; documents left out come last."""
    plan = mixing_plan(spark.read.parquet(f"{root}/documents.parquet"))
    first = F.try_element_at("positions", F.lit(1))
    return plan.sort(first.asc_nulls_last(), "doc_id")
