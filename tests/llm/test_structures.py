"""Manifest, shards and prefix trie against plain recomputations on small, invented rows, odd ones included."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest, neighbours, prefix_trie, shards

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(*fields) -> str:
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings left and right of its path."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run.start:k]), "".join(nodes[k + 1:run.stop])))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest("".join(nodes[run.start:run.stop])) for run in runs]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0], plain_leaf(*r)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    order = {name: sorted(groups[name], key=lambda x: (x[0] is not None, x)) for name in names}
    trees = [plain_tree([leaf for _, leaf in order[name]]) for name in names]
    root, above = plain_tree([r for r, _ in trees])
    return [(i, leaf, path + up, subroot, root) for name, (subroot, paths), up in zip(names, trees, above, strict=True)
            for (i, leaf), path in zip(order[name], paths, strict=True)]


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    """Blocks of 3 and 9 leaves make blocks of blocks; one source has most rows, and one a single row."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    rows = [(i, "big", "en", i, f"text\n{i}") for i in range(100)] + [(i, f"ü{i % 4}", None, None, "é" * i) for i in range(100, 137)]
    rows += [(900, None, None, None, None), (901, "one", "-", 1, ""), (7, "big", "en", 7, "text\n7"), (7, "big", "en", 7, "other")]
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA).withColumn("hash", F.lit("own")), carry=("hash",)).collect()
    assert sorted((r.doc_id, r.leaf, [tuple(x) for x in r.path], r.subroot, r.root) for r in found) == sorted(plain_manifest(rows))
    assert {r.hash for r in found} == {"own"}


def test_only_unchanged_rows_fold_to_the_root(spark):
    rows = [(i, f"s{i % 2}", "en", i, f"text {i}") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "now", manifest.leaf_hash("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 5, "forged").otherwise(F.col("text"))))
    checked = manifest.manifest(docs, carry=("now",)).withColumn("root_now", manifest.folded(F.col("now"), F.col("path")))
    assert [r.doc_id for r in checked.where("root_now <> root").collect()] == [5]


def test_a_new_shard_takes_records_only_for_itself(spark):
    keys = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("own").alias("s")).union(
        spark.sql("SELECT NULL, 'own' FROM range(200)"))
    weights = [1.0, 2.0, 0.0, 1.0]
    rows = shards.assign(keys, weights=weights).withColumn("grown", shards.winner(F.col("doc_id"), [*weights, 1.0])).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
        assert r.grown in (r["shard"], 4) and r.s == "own"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == 3200
    count = {i: sum(r["shard"] == i for r in rows if r.doc_id is not None) for i in range(4)}
    assert count[2] == 0 and 1350 < count[1] < 1650 and 650 < count[0] < 850
    assert 500 < sum(r.grown == 4 for r in rows if r.doc_id is not None) < 700
    assert len({r["shard"] for r in rows if r.doc_id is None}) == 1


def test_shards_are_written_in_the_order_of_their_slots(spark, scratch):
    folder = f"{scratch}/shards-{random.random()}"
    assigned = shards.assign(spark.range(100).withColumnRenamed("id", "doc_id"), weights=[1.0, 1.0])
    shards.write_shards(assigned, folder)
    back = spark.read.parquet(folder)
    assert sorted((r.doc_id, r["shard"], r.slot) for r in back.collect()) == sorted(map(tuple, assigned.collect()))
    assert [r.slot for r in spark.read.parquet(f"{folder}/shard=1").coalesce(1).collect()] == sorted(
        r.slot for r in back.where("shard = 1").collect())


def plain_trie(turns: list[tuple], branches: list[tuple]) -> list[tuple]:
    own, whole = defaultdict(list), {}
    for c, turn, role, text in turns:
        own[c].append((turn is not None, turn or 0, digest(f"{len((role or '').encode())}:{role or ''}{text or ''}"), role or "", text or ""))
    own = {c: [t[3:] for t in sorted(ts)] for c, ts in own.items()}
    for c, base, head in branches:
        whole[c] = tuple(own.get(base, [])[:head] + own.get(c, [])[head:])
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, seq in whole.items():
        ends[seq].append(c)
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    for seq in members:
        if seq:
            children[seq[:-1]].append(seq)
    leaves, saved = {}, {}
    for seq in sorted(members, key=len, reverse=True):
        leaves[seq] = sum(leaves[x] for x in children[seq]) or 1
        saved[seq] = sum(saved[x] for x in children[seq]) + (len(members[seq]) - 1) * (len(seq[-1][1]) if seq else 0)
    return [(min(m), len(seq), min(members[seq[:-1]]) if seq else None, len(m), len(children[seq]), leaves[seq], saved[seq],
             digest(",".join(map(str, sorted(ends[seq]))))) for seq, m in members.items()]


def test_trie_equals_one_built_from_whole_conversations(spark):
    """Invented conversations: most begin alike, one is long, some are copies, and smaller ids branch off larger ones."""
    rng = random.Random(6)
    turns = [(c, t, "user" if t % 2 else None, "hello" if t < rng.randint(0, 6) else rng.choice(["yes", "no", "nö", None]))
             for c in range(60) for t in range(rng.randint(1, 9))]
    turns += [(100, t, "user", f"{t}") for t in range(300)] + [(c, t, "user", "same") for c in range(200, 260) for t in range(4)]
    turns += [(300, None, "a", "first"), (300, 5, "a", "x"), (300, 5, "a", "x"), (5, 3, "late", "x")]
    branches = [(c, rng.choice([c, 100, 200, 999, 300, rng.randrange(60)]), rng.randint(0, 7)) for c in sorted({t[0] for t in turns})]
    branches += [(400, 100, 290), (401, 100, 0), (402, 999, 3)]
    found = prefix_trie.prefix_trie(
        spark.createDataFrame([*turns, (None, 1, "user", "nobody's")], "conv_id bigint, turn bigint, role string, text string"),
        spark.createDataFrame(branches, "conv_id bigint, base bigint, head int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie(turns, branches), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.manifest(none).count() == shards.assign(none).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns.selectExpr("conv_id", "conv_id AS base", "1 AS head")).count() == 0


@pytest.mark.parametrize("ids", [[5], [], [None, 3, None, 4, 4, 9], [2**62 + i for i in range(40)], [-7, *range(0, 2000, 3)]])
def test_every_row_meets_the_next(spark, ids):
    """The first row follows the last; rows without an id come first, and rows that share one go by their values."""
    rows = sorted(((i, f"{n % 7} {n}") for n, i in enumerate(ids)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    table = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id bigint, text string").repartition(3)
    found = neighbours.with_next(table, "doc_id", "text")
    assert found.columns == ["doc_id", "text", "next_text"]
    expected = [(*r, rows[(n + 1) % len(rows)][1]) for n, r in enumerate(rows)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
