"""Token counts that follow edits without encoding whole documents again.

A text is cut into segments where the tokenizer always starts a new pre-token,
so segments can be encoded apart.  A segment tree keeps the characters and
tokens of each segment and their sums.  An edit is located by descending the
tree.  Only the segments it touches are encoded again, joined with a neighbour
where the edit made their border unsafe, and cut into segments anew, so that a
long insertion does not become one segment that later edits encode whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .session import prepare
from .vocab import broadcast_file, byte_bpe

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Least characters in a segment.
SEGMENT = 400

#: One space between two visible ASCII characters: a pre-token always starts at the space.
_BORDER = re.compile(r"(?<=[!-~]) (?=[!-~])")


def segments(text: str) -> list[str]:
    """Parts of a text that can be encoded apart."""
    cuts, last = [0], 0
    while (m := _BORDER.search(text, last + SEGMENT)) is not None:
        last = m.start()
        cuts.append(last)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """Characters and tokens per segment (the leaves) with subtree sums above them."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, parts: list[str], encoder: tiktoken.Encoding) -> "CountTree":
        tree = cls([], [])
        tree._grow([len(p) for p in parts], [count(p, encoder) for p in parts])
        return tree

    def _grow(self, chars: list[int], tokens: list[int]) -> None:
        """Start again from the given leaves."""
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        unused = [0] * (self.leaves - len(chars))
        self.chars, self.tokens = [0] * self.leaves + chars + unused, [0] * self.leaves + tokens + unused
        for i in range(self.leaves - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The segment that holds a character position, and where it starts."""
        i, start = 1, 0
        while i < self.leaves:
            i *= 2
            if position >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.leaves, start

    def put(self, segment: int, chars: int, tokens: int) -> None:
        i = segment + self.leaves
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """New segments in place of those from ``first`` to ``last``; the tree grows if they do not fit."""
        unused = [0] * (last - first + 1 - len(chars))
        if len(chars) <= last - first + 1:
            for i, both in enumerate(zip(chars + unused, tokens + unused), first):
                self.put(i, *both)
            return
        leaves = [*zip(self.chars, self.tokens)][self.leaves:]
        kept = [leaf for leaf in leaves[:first] + [*zip(chars, tokens)] + leaves[last + 1:] if leaf[0]]
        self._grow([c for c, _ in kept], [t for _, t in kept])


def count(text: str, encoder: tiktoken.Encoding) -> int:
    return len(encoder.encode_to_numpy(text, allowed_special="all"))


def edit(text: str, tree: CountTree, start: int, end: int, new: str, encoder: tiktoken.Encoding) -> tuple[str, int]:
    """Replace ``text[start:end]`` and update the tree: the new text and the characters encoded."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    first, left = tree.find(start)
    last, right = tree.find(max(start, end - 1))
    right += tree.chars[last + tree.leaves]
    text = text[:start] + new + text[end:]
    right += len(new) - (end - start)
    while left > 0 and not _BORDER.match(text, left):
        first, left = tree.find(left - 1)
    while right < len(text) and not _BORDER.match(text, right):
        last, begin = tree.find(right - len(new) + (end - start))
        right += tree.chars[last + tree.leaves]
    parts = segments(text[left:right])
    tree.replace(first, last, [len(p) for p in parts], [count(p, encoder) for p in parts])
    return text, right - left


def with_trees(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, text`` and the count tree of every row (``tree_chars``, ``tree_tokens``).

    A null text becomes an empty one with 0 tokens.
    """
    prepare(spark)
    ranks = broadcast_file(spark, VOCABULARY, vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(ranks)
        for b in batches:
            trees = [CountTree.build(segments(t), encoder) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([t.chars for t in trees], pa.list_(pa.int64())),
                 pa.array([t.tokens for t in trees], pa.list_(pa.int64()))], ["doc_id", "text", "tree_chars", "tree_tokens"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        build, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, tree_chars array<bigint>, tree_tokens array<bigint>")


def apply_edits(spark: SparkSession, counted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` (``start, end, new``, in order) to its text and tree.

    Positions are code points of the text as the edits before left it, and are
    clipped to it.  A null edit list changes nothing; null fields of an edit
    count as position 0 and an empty replacement.  Adds ``tokens_before``,
    ``tokens`` and ``encoded_chars``.
    """
    prepare(spark)
    ranks = broadcast_file(spark, VOCABULARY, vocabulary)
    kept = ["doc_id", "text", "tree_chars", "tree_tokens"]

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(ranks)
        for b in batches:
            out = []
            for doc, text, chars, tokens, edits in zip(*(b[c].to_pylist() for c in [*kept, "edits"])):
                tree, encoded, before = CountTree(chars, tokens), 0, tokens[1]
                for e in edits or []:
                    if e is not None:
                        text, again = edit(text, tree, e["start"] or 0, e["end"] or 0, e["new"] or "", encoder)
                        encoded += again
                out.append((doc, text, tree.chars, tree.tokens, before, tree.tokens[1], encoded))
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [b.schema.field("doc_id").type, pa.string(), *[pa.list_(pa.int64())] * 2,
                                                          *[pa.int64()] * 3])],
                [*kept, "tokens_before", "tokens", "encoded_chars"])

    return counted.select(*kept, "edits").mapInArrow(
        change, f"doc_id {counted.schema['doc_id'].dataType.simpleString()}, text string, tree_chars array<bigint>, "
                "tree_tokens array<bigint>, tokens_before long, tokens long, encoded_chars long")
