"""Dealing records into shards so that a change of their number moves few of them.

Rendezvous hashing: every record draws a number for each shard from its key and goes to the shard with the best draw.
A further shard wins only the records whose draw for it is best, and no other record moves. A shard of twice the weight
wins twice as many, because a draw u from (0, 1) counts as ``-weight / ln(u)``.

Inside its shard each record has a slot, counted from 0 without gaps. Shards are few and large, so slots are counted in
slices of a shard, which are as small as the number of slices makes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import checkpoint, without

SHARDS = 24
#: Slices of a shard; each is counted on its own.
SLICES = 4096


def winner(key: Column, weights: list[float]) -> Column:
    """The shard that the record with this key belongs to. A shard of weight 0 gets none; NULL is a key like others."""
    def draw(shard: int) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
        return F.struct((-weights[shard] / F.ln(u)).alias("draw"), F.lit(shard).alias("shard"))

    drawn = [draw(i) for i, w in enumerate(weights) if w > 0]
    if not drawn:
        raise ValueError("no shard has a weight above 0")
    return (F.greatest(*drawn) if len(drawn) > 1 else drawn[0])["shard"]


def assign(records: DataFrame, key: str = "doc_id", weights: list[float] | None = None) -> DataFrame:
    """Adds ``shard`` and ``slot`` to every record; by default there are ``SHARDS`` shards of equal weight.

    The shard follows from the key and the weights alone, so records with the same key stay together. Slots follow the
    hash of the whole record, so a key with many records is no hot spot; equal records take the slots next to each other
    in any order.
    """
    records = without(records, "shard", "slot")
    columns = [F.col(f"`{c}`") for c, kind in records.dtypes if "map<" not in kind and "variant" not in kind]
    dealt = (records.withColumn("shard", winner(F.col(key), weights or [1.0] * SHARDS)).withColumn("__draw", F.xxhash64(*columns))
             .withColumn("__slice", F.pmod(F.shiftright("__draw", 32), F.lit(SLICES)).cast("int")))
    earlier = Window.partitionBy("__s").orderBy("__i").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col("shard").alias("__s"), F.col("__slice").alias("__i")).agg(F.count("*").alias("n"))
              .select("__s", "__i", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start")))
    inside = F.row_number().over(Window.partitionBy("shard", "__slice").orderBy("__draw", key))
    return (dealt.withColumn("__number", inside)
            .join(starts, (F.col("shard") == F.col("__s")) & (F.col("__slice") == F.col("__i")))
            .select(*(f"`{c}`" for c in records.columns), "shard", (F.col("__start") + F.col("__number") - 1).alias("slot")))


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Writes each shard into its own folder ``shard=<i>``, in files that follow the order of the slots."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark, root: str) -> DataFrame:
    """Every document's shard and slot, and the shard it would have if there were one more."""
    docs = checkpoint(spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")))  # texts are read once
    return assign(docs).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                               winner(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
