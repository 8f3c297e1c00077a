"""Removing long passages that occur more than once, found through anchors at fixed places.

A passage repeats when a window of ``window`` consecutive words occurs at two places. Wherever it does, the
window holds a whole *block*: one of the non-overlapping runs of ``(window + 1) // 2`` words into which every
text is cut. So the search has two steps:

1. *Anchors*: every text's blocks are the index, and the run of words at every position probes it. A run that
   equals a block somewhere else is an anchor.
2. *Extension*: only windows around anchors are compared in full. Joined, the windows that occur twice are the
   maximal exact repeats.

Texts are dealt into groups of a few megabytes. A group sends each hash once, however often it occurs there, and
hears which of them it shares; so no step emits pairs, and a passage that most documents hold costs each group
one hash. Windows are compared by 62-bit hashes.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import run_hashes, texts, with_columns, without

WINDOW = 35
#: Bytes of text in a group, and of text whose hashes meet in one task.
GROUP_BYTES, BUCKET_BYTES = 8_000_000, 12_000_000

#: An entry holds a hash in its upper 62 bits and two marks: it is the hash of a block; the group has it twice.
BLOCK, TWICE = np.uint64(1), np.uint64(2)
#: Probes outnumber all else, so they keep 48 bits: a false anchor only adds windows to the second step.
SHORT, FULL = np.uint64(0xFFFFFFFFFFFF0000), np.uint64(0xFFFFFFFFFFFFFFFC)
_ENTRIES = "bucket int, group int, entries binary"
_SHARED = "group int, hashes binary"


class _Words:
    """The hashed words of a group's texts, end to end."""

    def __init__(self, table: pa.Table):
        self.texts = texts(table)
        hashes = [np.array([*map(xxhash.xxh3_64_intdigest, t.split())], np.uint64) for t in self.texts]
        self.sizes = np.array([len(h) for h in hashes], np.int64)
        self.hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.at = np.arange(len(self.hashes))
        self.start_of = np.repeat(self.starts, self.sizes)
        self.left = np.repeat(self.starts + self.sizes, self.sizes) - self.at

    def runs(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each position on; positions near the end of a text have none."""
        return run_hashes(self.hashes, size)


def _packed(entries: np.ndarray) -> bytes:
    """Byte by byte from the highest down: the upper bytes of sorted numbers then compress to almost nothing."""
    return entries.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _sent(group: int, hashes: np.ndarray, blocks: np.ndarray, mask: np.uint64, buckets: int) -> pa.Table:
    """A group's hashes, each once, dealt into buckets by their value."""
    v = np.sort((hashes & mask) | blocks.astype(np.uint64))
    last = np.flatnonzero(np.diff(v >> np.uint64(2), append=np.uint64(2**63)))
    v = v[last] | np.where(np.diff(last, prepend=-1) > 1, TWICE, np.uint64(0))  # a block sorts last
    bucket = ((v >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = [_packed(v[a:b]) for a, b in pairwise([*starts.tolist(), len(v)])]
    return pa.table({"bucket": pa.array(bucket[starts]), "group": pa.array([group] * len(parts), pa.int32()),
                     "entries": pa.array(parts, pa.binary())})


def _shared(table: pa.Table) -> pa.Table:
    """For each group that sent entries, the hashes that occur at two places, one of them a block."""
    sent = [_unpacked(x) for x in table["entries"].to_pylist()]
    v = np.sort(np.concatenate(sent))
    starts = np.flatnonzero(np.diff(v >> np.uint64(2), prepend=np.uint64(2**63)))
    marks = np.bitwise_or.reduceat(v & np.uint64(3), starts)
    twice = (np.diff(starts, append=len(v)) > 1) | (marks & TWICE > 0)
    found = v[starts[twice & (marks & BLOCK > 0)]] >> np.uint64(2)
    replies = [(g, mine.tobytes()) for g, s in zip(table["group"].to_pylist(), sent, strict=True)
               if len(mine := (s >> np.uint64(2))[_among(s >> np.uint64(2), found)])]
    return pa.table({"group": pa.array([g for g, _ in replies], pa.int32()),
                     "hashes": pa.array([x for _, x in replies], pa.binary())})


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _received(table: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64)
                                                             for x in table["hashes"].to_pylist())]))


def _covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Positions within ``size`` of a marked start at or before them."""
    total = np.concatenate([[0], np.cumsum(starts)])
    return total[1:] > total[np.maximum(np.arange(len(starts)) - size + 1, 0)]


def _cut(text: bytes, removed: np.ndarray) -> str:
    """``text`` without the marked words; what separates the others stays."""
    if removed.all():
        return ""
    parts = re.split(rb"([\x20\x09-\x0D]+)", text)
    first = 0 if parts[0] else 2  # white space in front
    kept = [parts[i] + (parts[i + 1] if i + 1 < len(parts) else b"")
            for i in (2 * np.flatnonzero(~removed) + first).tolist()]
    return b"".join(kept).decode()


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every word taken out of ``text`` that a repeated window of ``window`` words covers.

    All copies of a passage go, the first included, and repeats within one text count. Windows are judged on
    the texts as they come in. Adds ``n_words``, the words before, and ``n_removed``. A text that loses nothing
    stays as it is, NULL included.
    """
    block = (window + 1) // 2
    docs = without(docs, "n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = total // GROUP_BYTES + 1, total // BUCKET_BYTES + 1
    grouped = docs.withColumn("__group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))
    schema = with_columns(docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()))

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        w = _Words(table)
        full = (w.left >= block) & (np.repeat(w.sizes, w.sizes) >= window)
        return _sent(key[0].as_py(), w.runs(block)[full], ((w.at - w.start_of) % block == 0)[full], SHORT, buckets)

    def extend(key: tuple, table: pa.Table, anchors: pa.Table) -> pa.Table:
        if not anchors.num_rows:
            return _sent(key[0].as_py(), np.zeros(0, np.uint64), np.zeros(0, np.uint64), FULL, buckets)
        w = _Words(table)
        hit = _among((w.runs(block) & SHORT) >> np.uint64(2), _received(anchors)) & (w.left >= block)
        near = _covered(hit[::-1], window - block + 1)[::-1] & (w.left >= window)
        return _sent(key[0].as_py(), w.runs(window)[near], np.ones(near.sum()), FULL, buckets)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if repeats.num_rows:
            w = _Words(table)
            again = _among((w.runs(window) & FULL) >> np.uint64(2), _received(repeats)) & (w.left >= window)
            gone, sizes, starts = _covered(again, window), w.sizes, w.starts
            lost = np.add.reduceat(np.append(gone, False), starts) * (sizes > 0) if len(sizes) else sizes
        else:
            sizes = np.array([len(t.split()) for t in texts(table)], np.int64)
            lost = np.zeros(len(sizes), np.int64)
        text = table["text"].to_pylist()
        for i in np.flatnonzero(lost).tolist():
            text[i] = _cut(w.texts[i], gone[starts[i]:starts[i] + sizes[i]])
        new = {"text": pa.array(text, pa.string()), "n_words": pa.array(sizes), "n_removed": pa.array(lost, pa.int64())}
        return pa.table({f.name: new.get(f.name, table[f.name] if f.name in table.column_names else None)
                         for f in schema.fields})

    def shared(entries: DataFrame) -> DataFrame:
        return entries.groupBy("bucket").applyInArrow(_shared, _SHARED).groupBy("group")

    texts_of = grouped.groupBy("__group")
    anchors = shared(texts_of.applyInArrow(probe, _ENTRIES))
    repeats = shared(texts_of.cogroup(anchors).applyInArrow(extend, _ENTRIES))
    return texts_of.cogroup(repeats).applyInArrow(remove, schema)


def repeated_passages(spark, root: str) -> DataFrame:
    """Per document: its words, how many of them lie in passages that occur twice, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
