"""A Merkle manifest of a data set: one hash for all of it, and a short proof for every row.

Each row is hashed into a leaf. Within a group, three leaves in a row are hashed into a parent, three parents into
theirs, and so on up to the group's root; the groups' roots are joined the same way. Whoever keeps the one hash at the
top can later check any single row from the row itself and the hashes beside its path.

The tree is never walked node by node. An aligned block of leaves keeps each of its levels as one string of
hexadecimal digests: parents are hashes of substrings of fixed width, and the siblings on a leaf's path are the
substrings beside its own. The blocks' tops are the leaves of the next, far smaller tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import checkpoint, in_parts, running_totals

#: Children of a node, and levels in a block.
FAN, LEVELS = 3, 5
BLOCK = FAN**LEVELS
#: Hexadecimal digits of a hash.
WIDTH = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def leaf_hash(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each with its length in front so that no two rows are written alike; NULL is ``-``."""
    def written(c: Column | str) -> Column:
        c = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _levels(leaves: Column, steps: Column) -> Column:
    """A block's levels from the leaves up, each one string; ``steps`` says how many to build."""
    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int"))
        return F.array_join(F.transform(runs, lambda r: F.sha2(
            F.substr(level, r * (FAN * WIDTH) + 1, F.lit(FAN * WIDTH)), 256)), "")

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves), lambda levels, i: F.when(
        i <= steps, F.array_append(levels, parents(F.element_at(levels, -1)))).otherwise(levels))


def _siblings(levels: Column, at: Column) -> Column:
    """What lies left and right of the path that starts at leaf ``at`` of a block, level by level."""
    def beside(level: Column, i: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(FAN), i)).cast("int")
        place = node % FAN
        return F.struct(F.substr(level, (node - place) * WIDTH + 1, place * WIDTH).alias("left"),
                        F.substr(level, (node + 1) * WIDTH + 1, (FAN - 1 - place) * WIDTH).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _climb(nodes: DataFrame, most: int, joined: bool = False) -> DataFrame:
    """Adds ``path``, ``top`` and ``root`` to ``nodes(tree, place, n, hash, ...)``.

    ``tree`` names the tree a node belongs to, ``n`` is that tree's number of nodes and ``most`` the largest of them;
    ``place`` counts from 0. ``joined`` says that only the tree above all trees is left.
    """
    carried = [c for c in nodes.columns if c not in ("tree", "place", "n")]
    # Levels up to one node, found by comparison: a rounded logarithm would be off at powers of FAN.
    steps = F.size(F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda x: F.pow(F.lit(FAN), x) < F.col("n")))
    members = F.array_sort(F.collect_list(F.struct("place", *carried)))
    blocks = checkpoint(
        nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
             .agg(members.alias("members"), F.first("n").alias("n"))
             .withColumn("levels", _levels(F.array_join("members.hash", ""), steps)))
    tops = blocks.select("tree", "block", "n", F.element_at("levels", -1).alias("hash"))
    if most > BLOCK:  # the tops of a tree's blocks are the leaves of a smaller tree
        higher = tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), "hash")
        above = _climb(higher, -(-most // BLOCK), joined).select(
            F.col("tree").alias("t"), F.col("place").alias("b"), F.col("path").alias("above"), "top", "root")
    elif joined:
        above = tops.select(F.col("tree").alias("t"), F.col("block").alias("b"), F.array().cast(_PATH).alias("above"),
                            F.col("hash").alias("top"), F.col("hash").alias("root"))
    else:  # every tree is down to its root, which is a leaf of the tree above them
        roots = in_parts(tops.select(F.struct(F.lit(0)).alias("all"), F.col("tree").alias("t"), "hash"), "t")
        places = running_totals(roots, "all", ["t"], place=F.lit(1))
        above = _climb(places.select(F.col("all").alias("tree"), (F.col("place") - 1).alias("place"),
                                     F.col("place_all").alias("n"), "hash", "t"), roots.count(), True).select(
            "t", F.lit(0).alias("b"), F.col("path").alias("above"), F.col("hash").alias("top"), "root")
    own = F.transform("members", lambda m, i: F.struct(
        m.alias("m"), F.concat(_siblings(F.col("levels"), i), F.col("above")).alias("path")))
    return (blocks.join(above, (F.col("tree") == F.col("t")) & (F.col("block") == F.col("b")))
            .select("tree", "top", "root", F.inline(own)).select("tree", "m.*", "path", "top", "root"))


def manifest(docs: DataFrame, group: str = "source", order: str = "doc_id", fields: tuple[str, ...] = FIELDS,
             carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``order``, its ``leaf``, its ``path`` of siblings, its group's ``subroot`` and the ``root``.

    A group's leaves stand in ascending ``order``, rows with the same value by their hash; groups follow one another by
    their name, NULL first. ``fields`` are what a leaf covers. Texts are read once and never moved. An empty table has
    no rows and so no root. ``carry`` names further columns of ``docs`` to keep.
    """
    kept = ["__kept"] if carry else []
    leaves = docs.select(F.struct(F.col(group).alias("name")).alias("tree"), F.col(order).alias("__order"),
                         leaf_hash(*fields).alias("hash"), *(F.struct(*carry).alias(k) for k in kept))
    places = running_totals(in_parts(leaves, "tree", "__order", "hash"), "tree", ["__order", "hash"], place=F.lit(1))
    most = places.agg(F.max("place_all")).first()[0] or 0
    nodes = places.select("tree", (F.col("place") - 1).alias("place"), F.col("place_all").alias("n"), "hash", "__order", *kept)
    return _climb(nodes, most).select(F.col("__order").alias(order), F.col("hash").alias("leaf"), "path",
                                      F.col("top").alias("subroot"), "root", *(f"{k}.*" for k in kept))


def proof(path: Column) -> Column:
    """A path's siblings as one string, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's leaf and its path. It is the manifest's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))
