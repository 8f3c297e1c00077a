"""Near-duplicate documents by SimHash fingerprints, found through a perfect Golay code.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most four. To find such pairs
without comparing all of them, a fingerprint is cut into three segments, and each segment is decoded to the
nearby words of the binary Golay code (23 bits, 12 of them information). That code is perfect: every segment
lies within three bits of one code word. If we keep all code words within four bits (one or six of them), then

* segments that differ in one bit share the *nearest* code word of one with some nearby word of the other;
* segments that differ in two bits share a nearby code word.

Four differing bits over three segments leave two cases. Either one segment is equal, and of the two others
one differs in two bits at most; or every segment differs, and then two of them differ in exactly one bit.
Each case gives join keys of 33 to 36 bits, so unrelated fingerprints rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import checkpoint, slices, texts, whole_runs
from tidemark.llm.components import connected_components

MAX_BITS = 4
SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code.
GENERATOR = 0b101011100011


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


def _error_patterns() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits, the lightest first, filled up with -1."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for s, p in zip(_syndromes(patterns).tolist(), patterns.tolist(), strict=True):
            found[s].append(p)
    out = np.full((2048, max(map(len, found))), -1, np.int64)
    for row, patterns in zip(out, found, strict=True):
        row[:len(patterns)] = patterns
    return out


_PATTERNS = _error_patterns()


def nearby_code_words(segment: np.ndarray) -> np.ndarray:
    """Indices of the code words within four bits, one column each; the nearest first, -1 for none."""
    errors = _PATTERNS[_syndromes(segment)]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of lower-cased word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        hashes = [digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1:], strict=False)]
    h, ones = np.array(hashes, np.uint64), np.zeros(64, np.int64)
    for bit in range(8):  # sums eight bits at a time, one in each byte, over so few hashes that none overflows
        lanes = (h >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, np.arange(0, len(h), 255)).astype("<u8")
        ones[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.bitwise_or.reduce(np.where(2 * ones > len(h), np.uint64(1) << np.arange(64, dtype=np.uint64),
                                             np.uint64(0))))


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, simhash)`` of every document; ``simhash`` holds the 64 bits as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in texts(b)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found)], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, simhash bigint")


def _keys(f: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of join keys and the rows they belong to. The last bit of a key is 0 for a row to be found and
    1 for a row that only searches."""
    segments = [(f >> first) & ((1 << width) - 1) for first, width in SEGMENTS]
    near = [nearby_code_words(s) for s in segments]
    parity = [np.bitwise_count(s).astype(np.int64) & 1 for s in segments]
    for tag, (i, j) in enumerate(permutations(range(3), 2)):  # i is equal, j differs in two bits at most
        for word in near[j].T:
            at = np.flatnonzero(word >= 0)
            yield ((tag << 34 | segments[i][at] << 12 | word[at]) << 1), at
    for tag, (i, j) in enumerate(combinations(range(3), 2), 6):  # one bit differs in i and one in j
        def key(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray, tag: int = tag) -> np.ndarray:
            return tag << 34 | a << 14 | b << 2 | p << 1 | q

        yield key(near[i][:, 0], near[j][:, 0], parity[i], parity[j]) << 1, np.arange(len(f))
        for a in near[i].T:
            for b in near[j].T:
                at = np.flatnonzero((a >= 0) & (b >= 0))
                yield key(a[at], b[at], 1 - parity[i][at], 1 - parity[j][at]) << 1 | 1, at


def spanning_links(f: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links within ``max_bits`` that connect whatever such links connect, at most one per fingerprint.

    A member that has been reached is not compared again, so a dense group costs little more than its size.
    """
    while len(f) > 1:
        reached, f = [f[0]], f[1:]
        while reached and len(f):
            x = reached.pop()
            near = np.bitwise_count((f ^ x).view(np.uint64)) <= max_bits
            for y in f[near].tolist():
                yield int(x), y
            reached.extend(f[near])
            f = f[~near]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``simhash`` values differing in ``max_bits`` bits at most."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            f = b.column("simhash").to_numpy(zero_copy_only=False)
            for key, at in _keys(f):
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(f[at])], ["key", "simhash"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cols in whole_runs(batches, lambda c: c["key"] >> 1):
            key, f = cols["key"], cols["simhash"]
            starts = np.flatnonzero(np.diff(key >> 1, prepend=-1))
            sizes = np.diff(starts, append=len(key))
            worth = (sizes > 1) & (key[starts] & 1 == 0)
            found = [x for s, n in zip(starts[worth].tolist(), sizes[worth].tolist(), strict=True)
                     for x in spanning_links(f[s:s + n], max_bits)]
            a, b = np.array(sorted(set(found)), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = distinct.select("simhash").mapInArrow(keys, "key bigint, simhash bigint")
    return (keyed.repartition(F.shiftright("key", 1)).sortWithinPartitions("key")
            .mapInArrow(links, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, simhash, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included. Texts without
    words have fingerprint 0 and are linked like any others. Repeated ids give one row each; a NULL id
    gets the component of its fingerprint and never names one. Equal fingerprints are reduced to one before
    the search, so groups of exact copies cost nothing, and no step emits all pairs of a group.
    """
    prints = checkpoint(fingerprints(docs, shingle))
    distinct = checkpoint(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")))
    named = distinct.where("first IS NOT NULL")
    links = fingerprint_links(named, max_bits)
    edges = (links.join(named.select(F.col("simhash").alias("a"), F.col("first").alias("x")), "a")
             .join(named.select(F.col("simhash").alias("b"), F.col("first").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    found = connected_components(edges).withColumnRenamed("node", "first")
    labels = distinct.join(found, "first", "left").select(
        "simhash", F.coalesce("component", "first").alias("component_id"))
    return prints.join(labels, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one whose id names the group.

    Rows that share an id count as one document, of which one row stays. Rows with a NULL id all stay.
    """
    ids = near_duplicates(docs, shingle, max_bits)
    keep = ids.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")).select(docs.columns))


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and the group of near duplicates it is in."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
