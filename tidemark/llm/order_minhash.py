"""Document fingerprints that follow edit distance: order MinHash.

MinHash compares which substrings two texts have, not where. Order MinHash selects, under each of many random
orders, the few smallest substrings of a text and hashes them in the order in which they stand there. Repeated
substrings are told apart by their occurrence number. Two texts then agree on a hash only if they share substrings
in the same order, so the share of equal hashes falls with every kind of edit, moved passages included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import mix, run_hashes, with_columns, without

#: Characters of a substring, substrings in a tuple, and tuples in a fingerprint.
SUBSTRING, TUPLE, TUPLES = 8, 2, 64
#: Hexadecimal digits of each tuple's hash.
DIGITS = 4
#: Values ranked at a time.
_ROOM = 1 << 21
_ORDERS = np.random.default_rng(0).integers(0, 2**31, TUPLES, np.uint32) * np.uint32(2) + np.uint32(1)


def occurrences(h: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    bits = np.uint64(max(1, len(h).bit_length()))
    ordered = np.sort((h >> bits << bits) | np.arange(len(h), dtype=np.uint64))
    first = np.flatnonzero(np.diff(ordered >> bits, prepend=~(ordered[:1] >> bits)))
    out = np.empty(len(h), np.uint64)
    out[(ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = (
        np.arange(len(h)) - np.repeat(first, np.diff(first, append=len(h))))
    return out


def fingerprint(text: str) -> str:
    """``TUPLES`` hashes in hexadecimal. A text shorter than a substring is padded, and an empty one gives zeros."""
    if not text:
        return "0" * (TUPLES * DIGITS)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    codes = np.concatenate([codes, np.zeros(max(0, SUBSTRING + TUPLE - 1 - len(codes)), np.uint64)])
    h = run_hashes(mix(codes), SUBSTRING)[:len(codes) - SUBSTRING + 1]
    value = mix(h + occurrences(h) * np.uint64(0xD6E8FEB86659FD93)).astype(np.uint32)
    found = []
    for at in range(0, TUPLES, step := max(1, _ROOM // len(h))):
        ranks = value * _ORDERS[at:at + step, None]
        rows, chosen = np.arange(len(ranks)), []
        for _ in range(TUPLE):
            chosen.append(ranks.argmin(1))
            ranks[rows, chosen[-1]] = np.uint32(2**32 - 1)
        out = np.zeros(len(ranks), np.uint64)
        for place in np.sort(chosen, 0):
            out = mix(out * np.uint64(3) + h[place])
        found.append(out)
    return (np.concatenate(found) >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds a column with the fingerprint of each text. Equal texts have equal ones, and NULL counts as empty."""
    docs = without(docs, name)
    schema = with_columns(docs.schema, T.StructField(name, T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [fingerprint(t or "") for t in b.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.string())], schema.names)

    return docs.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes that two fingerprints have in common, from 0 to 1."""
    def part(x: Column, i: Column) -> Column:
        return F.substr(x, i * DIGITS + 1, F.lit(DIGITS))

    same = F.filter(F.sequence(F.lit(0), F.lit(TUPLES - 1)), lambda i: part(a, i) == part(b, i))
    return F.size(same) / TUPLES
