"""The trie of conversations that begin alike, and what sharing their beginnings would save.

Conversations often branch off others: they repeat the first turns of a base and go on by themselves. They are given as
such, by their base and the number of turns they take from it, and their full texts are never put together.

Each turn is a number, and a sequence of turns has the fingerprint ``sum of t_i * x**i``, modulo three primes. The
fingerprint of two sequences in a row follows from those of both and the length of the first, so what a branch begins
with is read off its base and only joined to what its own turns add. Prefixes with the same fingerprint are one node of
the trie. Every prefix also refers to its last stored turn by a digest; that all prefixes of a node agree on it, and on
the node before, proves them equal.

A node is named after the smallest conversation that passes through it. The nodes of one name form a chain from some
depth down to the conversation's end, and sums over subtrees are added up along chains, with hanging chains added by
doubling: each round reaches twice as many chains up, so few rounds do for any depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import checkpoint, in_parts, running_totals

#: Modulus and base of each part of a fingerprint. The moduli are primes, so every base has an inverse.
LANES = ((2147483647, 1103515245), (2147483629, 1220703125), (2147483587, 1812433253))
#: Binary digits of the longest conversation's number of turns.
BITS = 32
SUMS = ("n_leaves", "saved_tokens")


def _power(base: int, prime: int, exponent: Column) -> Column:
    out = F.lit(1).cast("bigint")
    for bit in range(BITS):
        factor = F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(pow(base, 1 << bit, prime))).otherwise(F.lit(1))
        out = out * factor % prime
    return out


def stored_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` as ``(conv_id, pos, n, digest, chars)`` with fingerprints.

    ``pos`` counts a conversation's ``n`` turns from 1, by ``turn`` (NULL first) and then by content. ``v0`` to ``v2``
    fingerprint the conversation up to a turn and ``t0`` to ``t2`` are the turn's part in it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    slim = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", digest.alias("digest"), F.char_length(text).cast("bigint").alias("chars"))
    order = ["turn", "digest"]
    placed = running_totals(in_parts(slim, "conv_id", *order), "conv_id", order, pos=F.lit(1)).withColumnRenamed("pos_all", "n")
    number = {f"t{k}": (F.conv(F.substring("digest", 1 + 7 * k, 7), 16, 10).cast("bigint") + 1)
              * _power(x, p, F.col("pos")) % p for k, (p, x) in enumerate(LANES)}
    placed = checkpoint(placed.withColumns(number))
    sums = running_totals(placed, "conv_id", ["pos"], **{f"v{k}": F.col(f"t{k}") for k in range(len(LANES))})
    return checkpoint(sums.select("conv_id", "pos", "n", "digest", "chars", *(f"t{k}" for k in range(len(LANES))),
                                  *((F.col(f"v{k}") % p).alias(f"v{k}") for k, (p, _) in enumerate(LANES))))


def prefixes(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Every beginning of every conversation in ``branches(conv_id, base, head)``, the empty one included.

    A conversation has the first ``head`` turns of ``base``, or all if it has fewer, and then its own turns after its
    first ``head``. ``turns`` come from ``stored_turns``. Adds to each ``conv_id`` and ``depth`` the fingerprints ``node``
    and ``parent``, the ``digest`` and ``chars`` of the last turn, and whether the conversation ``ends`` there.
    """
    lanes = range(len(LANES))
    at_head = (branches.join(turns.withColumnRenamed("conv_id", "c"), F.col("base") == F.col("c"))
               .where(F.col("pos") == F.least("head", "n"))
               .select("conv_id", F.col("pos").alias("taken"), *(F.col(f"v{k}").alias(f"b{k}") for k in lanes)))
    own = (turns.join(branches, "conv_id").groupBy("conv_id").agg(
        F.max("n").alias("n_own"), *(F.max(F.when(F.col("pos") == F.col("head"), F.col(f"v{k}"))).alias(f"o{k}") for k in lanes)))
    zero = [c for k in lanes for c in (f"b{k}", f"o{k}")] + ["taken", "n_own"]
    joints = checkpoint(branches.join(at_head, "conv_id", "left").join(own, "conv_id", "left").fillna(0, zero)
                        .withColumn("length", F.col("taken") + F.greatest(F.col("n_own") - F.col("head"), F.lit(0))))

    def beginnings(rows: DataFrame, depth: Column, fingerprint: list[Column], turn: list[Column]) -> DataFrame:
        before = [F.pmod(v - t, F.lit(p)) for v, t, (p, _) in zip(fingerprint, turn, LANES, strict=True)]
        return rows.select("conv_id", depth.alias("depth"), F.concat_ws("-", depth, *fingerprint).alias("node"),
                           F.concat_ws("-", depth - 1, *before).alias("parent"), "digest", "chars",
                           (depth == F.col("length")).alias("ends"))

    head = joints.join(turns.drop("n").withColumnRenamed("conv_id", "c"), (F.col("base") == F.col("c")) & (F.col("pos") <= F.col("head")))
    tail = joints.join(turns.drop("n"), "conv_id").where("pos > head")
    # Where the base is shorter than the part to take, own turns move up.
    moved = [_power(pow(x, -1, p), p, F.col("head") - F.col("taken")) for p, x in LANES]
    joined = [F.pmod(F.col(f"b{k}") + moved[k] * F.pmod(F.col(f"v{k}") - F.col(f"o{k}"), F.lit(p)), F.lit(p))
              for k, (p, _) in enumerate(LANES)]
    last = [moved[k] * F.col(f"t{k}") % p for k, (p, _) in enumerate(LANES)]
    nothing = [F.lit(0).cast("bigint")] * len(LANES)
    root = joints.select("conv_id", "length", F.lit("").alias("digest"), F.lit(0).cast("bigint").alias("chars"))
    return (beginnings(head, F.col("pos"), [F.col(f"v{k}") for k in lanes], [F.col(f"t{k}") for k in lanes])
            .union(beginnings(tail, F.col("pos") - F.col("head") + F.col("taken"), joined, last))
            .union(beginnings(root, F.lit(0).cast("bigint"), nothing, nothing)))


def _digests_of_ends(rows: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a hash of the ids of all conversations that end at a node, ascending, with commas.

    Ids are written out in ranges and hashed range by range, so a node where most conversations end needs no memory.
    """
    ids = in_parts(rows.where("ends").select("node", "conv_id"), "node", "conv_id")
    runs = ids.groupBy("node", "part").agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for b in batches:
            done = []
            for name, ids in zip(b.column("node").to_pylist(), b.column("ids").to_pylist(), strict=True):
                if name != node:
                    done.append((node, state.hexdigest()))
                    node, state = name, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _ended(done)
        yield _ended([(node, state.hexdigest())])

    def _ended(done: list[tuple[str | None, str]]) -> pa.RecordBatch:
        done = [x for x in done if x[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], pa.string()) for i in range(2)], ["node", "ends_sha256"])

    return (runs.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(run, "node string, ends_sha256 string"))


def _with_hanging_chains(chains: DataFrame) -> DataFrame:
    """Adds to the sums of ``chains(conv_id, up, ...)`` those of all chains that hang from them, directly or not.

    After round i the sums cover the next ``2**i - 1`` chains below and ``up`` is the chain ``2**i`` above.
    """
    while not chains.where("up IS NOT NULL").isEmpty():
        below = chains.where("up IS NOT NULL").groupBy(F.col("up").alias("c")).agg(*(F.sum(s).alias(f"{s}_below") for s in SUMS))
        higher = chains.select(F.col("conv_id").alias("c2"), F.col("up").alias("up2"))
        chains = checkpoint(
            chains.join(below, F.col("conv_id") == F.col("c"), "left").join(higher, F.col("up") == F.col("c2"), "left")
                  .select("conv_id", F.col("up2").alias("up"), *((F.col(s) + F.coalesce(f"{s}_below", F.lit(0))).alias(s) for s in SUMS)))
    return chains.drop("up")


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``branches`` (see ``prefixes``), from the empty one on.

    A node is named by ``conv_id``, the smallest conversation that begins so, and ``depth``. ``parent_conv_id`` names the
    node before (NULL for the first). ``n_convs`` counts the conversations, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the nodes below without children, or the node itself. ``saved_tokens`` are the characters that need not
    be read again if every turn below is read once for all conversations that share it. ``ends_sha256`` is a digest of
    the conversations that end here. NULL roles and texts count as empty; turns without a ``conv_id`` are left out.
    """
    rows = checkpoint(prefixes(stored_turns(turns), branches))
    turn = F.xxhash64("digest")
    same = F.when(F.min(turn) == F.max(turn), F.min("conv_id")).otherwise(
        F.raise_error(F.lit("different turns with one fingerprint; use other bases")).cast("bigint"))
    nodes = checkpoint(rows.groupBy("node", "parent", "depth").agg(
        same.alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")))
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = checkpoint(nodes.join(names, "parent", "left").drop("parent"))
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = checkpoint(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
                       .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint"))
                       .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")))
    other = F.when(F.col("parent_conv_id") != F.col("conv_id"), F.col("parent_conv_id"))
    chains = checkpoint(nodes.groupBy("conv_id").agg(F.max(other).alias("up"), F.min("depth").alias("top"),
                                                     *(F.sum(s).alias(s) for s in SUMS)))
    hanging = (_with_hanging_chains(chains.drop("top")).join(chains.select("conv_id", "up", "top"), "conv_id").where("up IS NOT NULL")
               .groupBy(F.col("up").alias("conv_id"), (F.col("top") - 1).alias("depth"))
               .agg(*(F.sum(s).alias(f"{s}_below") for s in SUMS)))
    nodes = nodes.join(hanging, ["conv_id", "depth"], "left").withColumns(
        {f"{s}_here": F.col(s) + F.coalesce(f"{s}_below", F.lit(0)) for s in SUMS}).drop(*SUMS, *(f"{s}_below" for s in SUMS))
    sums = running_totals(in_parts(nodes, "conv_id", "depth"), "conv_id", ["depth"], **{s: F.col(f"{s}_here") for s in SUMS})
    return (sums.join(_digests_of_ends(rows), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    *((F.col(f"{s}_all") - F.col(s) + F.col(f"{s}_here")).alias(s) for s in SUMS),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
