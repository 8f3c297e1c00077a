"""Token counts under a unigram vocabulary, without tokenizing every word.

A unigram tokenizer cuts a word into the pieces whose probabilities have the largest product. The best score of a
word's first n characters depends on those characters alone, so words that begin alike share the work: distinct
words go into a trie, each node is scored once, from the nodes before it, and a word's count is read off its last
node. Texts then only add up the counts of their words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.common import texts, with_columns, without

#: Stands for the white space in front of a word.
SPACE = "▁"
#: Nodes and words that a task keeps; beyond that it starts a new trie.
MAX_NODES = 1_000_000


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Log-probabilities of a sentencepiece vocabulary's pieces. By default of piece_bpe_32k.model in TOKENIZER_DIR.

    Such files rank their pieces but count nothing, so a piece's probability follows Zipf's law by its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / r for r in range(1, len(pieces) + 1))
    return {p: -math.log(r * total) for r, p in enumerate(pieces, 1)}


class Counts(dict):
    """Tokens of each word met so far."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.longest = max(map(len, pieces), default=0)
        self.tails = dict.fromkeys((p[i:] for p in pieces for i in range(1, len(p))), None) | pieces
        self.per_byte = min(pieces.values(), default=0.0) - 10  # for characters that no piece has
        self.nodes = {"": (0.0, 0)}

    def __missing__(self, word: bytes) -> int:
        if len(self.nodes) + len(self) > MAX_NODES:
            self.clear()
            self.nodes = {"": (0.0, 0)}
        text = SPACE + word.decode()
        if len(text) > 4 * self.longest:
            return self.long(text)
        nodes, path = self.nodes, [self.nodes[""]]
        for end in range(1, len(text) + 1):
            node = nodes.get(text[:end])  # other words that begin alike have scored it
            if node is None:
                nodes[text[:end]] = node = self.step(text, end, path)
            path.append(node)
        self[word] = count = path[-1][1]
        return count

    def step(self, text: str, end: int, before: list | dict) -> tuple[float, int]:
        """Best score and its token count for ``text[:end]``, given those of the starts before it."""
        score, count = before[end - 1]
        size = len(text[end - 1].encode())
        score, count = score + size * self.per_byte, count + size
        tails = self.tails
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            if (tail := text[start:end]) not in tails:  # no piece ends like this, so none that is longer does
                break
            if (p := tails[tail]) is not None:
                s, n = before[start]
                if s + p > score or (s + p == score and n + 1 < count):
                    score, count = s + p, n + 1
        return score, count

    def long(self, text: str) -> int:
        """The same for a word so long that sharing is unlikely: only the last scores are kept."""
        last = {0: (0.0, 0)}
        for end in range(1, len(text) + 1):
            last[end] = self.step(text, end, last)
            last.pop(end - self.longest - 1, None)
        return last[len(text)][1]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Adds ``n_words`` and ``n_tokens``. Of equally likely cuts the one with fewer tokens counts."""
    docs = without(docs, "n_words", "n_tokens")
    schema = with_columns(docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(pieces)
        for b in batches:
            words = (t.split() for t in texts(b))
            found = [(len(w), sum(map(counts.__getitem__, w))) for w in words]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([n for _, n in found], pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def document_token_counts(spark, root: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_pieces()).select("doc_id", "n_words", "n_tokens")
