"""Byte-level BPE as a streaming transducer, for the tokenizers library's JSON files.

A merge list decides how far text still to come can change tokens already formed. Where two texts begin alike,
their tokens differ first at the last common byte, and the difference moves left only when a later merge joins a
token in front of it to one that starts there. ``sufficient_lookahead`` follows the longest such chain of merges.
Tokens that end that far before the end of what has been read are stable: they are emitted and forgotten, so
memory stays constant however long a text or a single word is. Decoding reads token by token, too, and keeps
only the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import slices, with_columns, without

#: How byte-level vocabularies cut text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Where text may be cut, because no pre-token crosses it: in front of a space between two words, and after the last
#: letter of a run, which also serves writing without spaces.
SAFE_CUT = regex.compile(r"(?<=\S)(?= \S)|(?<=\p{L})(?=\P{L})")
#: Characters of text read at a time, tokens decoded at a time, and words whose tokens are remembered.
PIECE, STEP, REMEMBERED = 1 << 16, 1 << 14, 200_000


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from
    U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes by which unknown text can reach back into the tokens before it.

    In a chain each merge comes later in the list than the one before, and its right part starts with the left
    part of that one.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in reversed(merges):
        far = len(left) + reach.get(left, 0)
        longest = max(longest, far)
        for n in range(1, len(right) + 1):
            if reach.get(right[:n], 0) < far:
                reach[right[:n]] = far
    return longest


class Transducer(dict):
    """Encodes and decodes. As a dictionary it holds the packed tokens of the words met lately."""

    def __init__(self, model: str):
        super().__init__()
        spec = json.loads(model)
        cut, merging = spec.get("pre_tokenizer") or {}, spec["model"]
        if (spec.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
                or not cut.get("use_regex", True) or merging.get("type", "BPE") != "BPE" or merging.get("dropout")
                or merging.get("ignore_merges")):
            raise ValueError("not a plain byte-level BPE: its normalizer, pre-tokenizer or merging is not supported")
        of = _byte_characters()
        as_bytes = {t: bytes(of[c] for c in t) for t in spec["model"]["vocab"]}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        ids = spec["model"]["vocab"]
        self.bytes = {i: as_bytes[t] for t, i in ids.items()}
        self.first = {as_bytes[t][0]: i for t, i in ids.items() if len(as_bytes[t]) == 1}
        self.ranks = {(ids[a], ids[b]): r for r, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        made: dict[int, int] = {}
        for (a, b), r in self.ranks.items():
            if max(made.get(a, -1), made.get(b, -1)) > r:
                raise ValueError("a merge uses a token that only a later merge forms")
            made.setdefault(self.merged[r], r)
        self.lookahead = sufficient_lookahead([(as_bytes[a], as_bytes[b]) for a, b in pairs])
        self.window = 2 * self.lookahead + max(map(len, as_bytes.values()))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None

    def __missing__(self, word: str) -> bytes:
        packed = self.packed(word.encode())
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """The tokens of ``data``: always the earliest merge of the list first, from left to right."""
        tokens, none, rank = [self.first[b] for b in data], len(self.merged), self.ranks.get
        ranks = [rank(p, none) for p in zip(tokens, tokens[1:], strict=False)]
        while ranks and (r := min(ranks)) < none:
            i = ranks.index(r)
            tokens[i:i + 2] = [self.merged[r]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), none)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), none)
        return tokens

    def packed(self, data: bytes) -> bytes:
        """Tokens of one pre-token. Reads a window at a time and keeps what more text could still change."""
        out, at = array("I"), 0
        while len(data) - at > self.window:
            end = at + self.window - self.lookahead
            for token in self.merge(data[at:at + self.window]):
                if at + len(self.bytes[token]) > end:
                    break
                out.append(token)
                at += len(self.bytes[token])
        out.extend(self.merge(data[at:]))
        return out.tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """Tokens as little-endian unsigned 32-bit integers, a piece of the text at a time."""
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                yield array("I", [self.special[part]]).tobytes()
                continue
            at = 0
            while at < len(part):
                cut = SAFE_CUT.search(part, at + PIECE)
                end = cut.start() if cut else len(part)
                yield b"".join(map(self.__getitem__, PRE_TOKEN.findall(part[at:end])))
                at = end

    def decode(self, packed: bytes) -> Iterator[str]:
        """Text of packed tokens; bytes that form no character give U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(packed), 4 * STEP):
            yield state.decode(b"".join(map(self.bytes.__getitem__, array("I", packed[at:at + 4 * STEP]))))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(model: str) -> Transducer:
    """The transducer of a tokenizer file's text; a task's process builds it once."""
    return Transducer(model)


def read_model(path: str | None = None) -> str:
    """A tokenizer file's text. By default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Adds ``tokens``, the ids of ``text`` as little-endian unsigned 32-bit integers, and ``n_tokens``.

    A NULL text has no tokens. Added tokens of the model, such as an end-of-text mark, are recognised in a text.
    """
    docs = without(docs, "tokens", "n_tokens")
    schema = with_columns(docs.schema, T.StructField("tokens", T.BinaryType()), T.StructField("n_tokens", T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = transducer(model)
        for b in slices(batches):
            packed = [b"".join(t.encode(x or "")) for x in b.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(packed, pa.binary()),
                                              pa.array([len(x) // 4 for x in packed], pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str, text: str = "decoded") -> DataFrame:
    """Replaces the packed ``tokens`` by their text; NULL tokens give an empty text."""
    rest = without(encoded, text)
    schema = with_columns(without(rest, "tokens").schema, T.StructField(text, T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = transducer(model)
        for b in slices(batches):
            texts = ["".join(t.decode(x or b"")) for x in b.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in schema.names[:-1]), pa.array(texts, pa.string())],
                                             schema.names)

    return rest.mapInArrow(run, schema)


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``tokens`` and ``n_tokens`` as ``encode`` gives them, and in ``text`` what the tokens decode to.

    Both ways are gone in one pass, so a task needs one Python process and one copy of the model. A NULL text
    comes back empty.
    """
    docs = without(docs, "tokens", "n_tokens")
    schema = with_columns(docs.schema, T.StructField("tokens", T.BinaryType()), T.StructField("n_tokens", T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = transducer(model)
        for b in slices(batches):
            packed = [b"".join(t.encode(x or "")) for x in b.column("text").to_pylist()]
            new = {"text": pa.array(["".join(t.decode(x)) for x in packed], pa.string()),
                   "tokens": pa.array(packed, pa.binary()), "n_tokens": pa.array([len(x) // 4 for x in packed], pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else b.column(n) for n in schema.names], schema.names)

    return docs.mapInArrow(run, schema)


def token_round_trip(spark, root: str) -> DataFrame:
    """Per document the number of tokens, a digest of their ids, and one of the text that they decode to."""
    docs = round_trip(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), read_model())
    return docs.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
