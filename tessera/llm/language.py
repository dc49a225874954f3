"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a text is summed over all of its segmentations into pieces
with the forward algorithm.  Pieces never cross white space, so the sum
factorises over words, and each distinct word is scored once per worker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .learning import balanced_sample, held_out
from .session import prepare
from .vocab import broadcast_file

VOCABULARY = "piece_bpe_32k.model"
#: Documents learned from, per language.
PER_LANGUAGE = 3000
UNDETERMINED = "und"
#: Probability of a character that no piece covers, in every language.
UNKNOWN = 1e-7
#: Pseudo-counts of the pooled distribution in each language's own.
SMOOTHING = 2000.0
#: Words whose scores a worker remembers.
REMEMBERED = 300_000
#: Words shorter than this are scored together.
TOGETHER = 32
_SPAN = TOGETHER + 1

_WORD_START = "▁"


class PieceModel:
    """Piece probabilities per language: ``pieces`` and a matrix of pieces by ``languages``."""

    def __init__(self, languages: list[str], pieces: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        pooled = counts.sum(axis=1, keepdims=True) + 0.5
        pooled /= pooled.sum()
        self.probability = (counts + SMOOTHING * pooled) / (counts.sum(axis=0) + SMOOTHING)
        self.pieces = pieces

    def forward(self) -> "WordScores":
        return WordScores(self)


class Trie:
    """Finds the pieces that start at every position of many words at once."""

    def __init__(self, pieces: list[str]) -> None:
        node = {"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                node.setdefault(piece[:n], len(node))
        steps = sorted((node[s[:-1]] << 21 | ord(s[-1]), n) for s, n in node.items() if s)
        #: Parent node and character of each edge, ascending, and the node it leads to.
        self.edges, self.nodes = (np.array(x, np.int64) for x in (zip(*steps) if steps else ([-1], [0])))
        self.piece = np.full(len(node), -1)
        self.piece[[node[p] for p in pieces]] = np.arange(len(pieces))

    def matches(self, text: str, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Span in its word, position in ``text`` and number of every piece found.

        ``begin`` is each position's place in its word, ``length`` the word's
        length.  A character that is no piece counts as piece -1.
        """
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at, node, found, n = np.arange(len(codes)), np.zeros(len(codes), np.int64), [], 0
        while len(at) or not n:
            edge = node << 21 | codes[at + n]
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            known = self.edges[place] == edge
            node = self.nodes[place]
            piece = np.where(known, self.piece[node], -1)
            n += 1
            hit = slice(None) if n == 1 else piece >= 0
            found.append((begin[at][hit] * _SPAN + begin[at][hit] + n, at[hit], piece[hit]))
            on = known & (begin[at] + n < length[at])
            at, node = at[on], node[on]
        return tuple(np.concatenate(x) for x in zip(*found))


class WordScores:
    """Log-probabilities of words per language, summed over all segmentations."""

    def __init__(self, model: PieceModel) -> None:
        self.rows = dict(zip(model.pieces, model.probability))
        self.longest = max(map(len, model.pieces), default=1)
        self.width = len(model.languages)
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, self.width))
        self.trie = Trie(model.pieces)
        self.table = np.vstack([model.probability, np.full((1, self.width), UNKNOWN)])

    def word(self, text: str) -> np.ndarray:
        text = _WORD_START + text
        n, scale = len(text), 0.0
        reach = [None] * (n + 1)  # probability of each prefix
        reach[0] = np.ones(self.width)
        for i in range(n):
            here, reach[i] = reach[i], None
            if here.max() < 1e-150:
                # Very long words: keep the few live prefixes within the range of a float.
                here = here * 1e150
                scale -= math.log(1e150)
                for j in range(i + 1, min(n, i + self.longest) + 1):
                    if reach[j] is not None:
                        reach[j] = reach[j] * 1e150
            if text[i] not in self.rows:
                step = here * UNKNOWN
                reach[i + 1] = step if reach[i + 1] is None else reach[i + 1] + step
            for j in range(i + 1, min(n, i + self.longest) + 1):
                row = self.rows.get(text[i:j])
                if row is not None:
                    step = here * row
                    reach[j] = step if reach[j] is None else reach[j] + step
        return np.log(np.maximum(reach[n], 1e-300)) + scale

    def words(self, texts: list[str]) -> np.ndarray:
        """Scores of many words at once: the same sums, taken position by position."""
        short = [k for k, w in enumerate(texts) if len(w) < TOGETHER]
        out = np.empty((len(texts), self.width))
        lengths = np.array([len(texts[k]) + 1 for k in short], int)
        word = np.repeat(np.arange(len(short)), lengths)
        begin = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        reach = np.zeros((TOGETHER + 1, len(short), self.width))
        reach[0] = 1.0
        spans, owners, pieces = self.trie.matches(_WORD_START.join(["", *[texts[k] for k in short]]), begin, lengths[word])
        order = np.argsort(spans, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(spans[order])) + 1) if len(order) else []:
            i, j = divmod(int(spans[own[0]]), _SPAN)
            of = word[owners[own]]
            reach[j, of] += reach[i, of] * self.table[pieces[own]]
        out[short] = np.log(np.maximum(reach[lengths, np.arange(len(short))], 1e-300))
        for k, w in enumerate(texts):
            if len(w) >= TOGETHER:
                out[k] = self.word(w)
        return out

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        """Scores of whole texts."""
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, np.empty((0, self.width))
        split = [t.split() for t in texts]
        new = list({w: None for t in split for w in t if w not in self.known})
        if new:
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, self.words(new)])
        return [self.scores[[self.known[w] for w in t]].sum(axis=0) for t in split]


def train(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None,
          per_language: int = PER_LANGUAGE) -> PieceModel:
    """Learn piece probabilities from a sample of the labelled, not held-out documents.

    The vocabulary's own segmentation is counted per language.  Only counts
    reach the caller: at most one row per piece and language.
    """
    prepare(spark)
    model = broadcast_file(spark, VOCABULARY, vocabulary)
    known = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()
                                                        & F.col("doc_id").isNotNull())
    sample = balanced_sample(known, "lang", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spm = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist()):
                total.setdefault(lang, np.zeros(spm.vocab_size(), np.int64))
                total[lang] += np.bincount(np.array(spm.encode(text), int), minlength=spm.vocab_size())
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                   pa.array(counts[used])], ["lang", "piece", "n"])

    rows = (sample.select("lang", "text").mapInArrow(count, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    spm = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    usable = [i for i in range(spm.vocab_size()) if not (spm.is_control(i) or spm.is_byte(i) or spm.is_unknown(i))]
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((spm.vocab_size(), len(languages)))
    for k, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        counts[own["piece"].to_numpy(), k] = own["n"].to_numpy()
    return PieceModel(languages, [spm.id_to_piece(i) for i in usable], counts[usable])


def identify(spark: SparkSession, docs: DataFrame, model: PieceModel, language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Every row of ``docs`` with its ``language`` and ``score``, the language's share of the probability.

    ``und`` with score 0 stands for a null text, a text without letters, and
    every text when the model knows no language.  Columns of ``docs`` that
    have the names of the two new columns are replaced.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop(language, score)
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, scorer = shared.value.languages, shared.value.forward()
        for b in batches:
            texts = b["text"].to_pylist()
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            usable = [i for i, t in enumerate(texts) if languages and t is not None and any(map(str.isalpha, t))]
            for i, logs in zip(usable, scorer.texts([texts[i] for i in usable])):
                best = int(np.argmax(logs))
                names[i], scores[i] = languages[best], float(1 / np.exp(logs - logs[best]).sum())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*b.schema.names, language, score])

    return kept.mapInArrow(predict, ", ".join([*fields, f"`{language}` string, `{score}` double"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the held-out fifth marked."""
    docs = read_table(spark, folder, "documents")
    model = train(spark, docs)
    return identify(spark, docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
