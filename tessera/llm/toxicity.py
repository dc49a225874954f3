"""Toxicity from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for
letters match plain words.  Terms and exception phrases are found in one pass
with an Aho-Corasick automaton, and the summed weight is set against the length
of the text.  Terms, weights and exceptions are learned from labelled
documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .learning import balanced_sample, held_out
from .session import prepare

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {"а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j",
              "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t",
              "у": "y", "ѵ": "v", "ԝ": "w", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k",
              "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i"}
#: Digits written for letters.  1 stands for both i and l, so these three share one letter.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i"}
SYMBOLS = {"@": "a", "$": "s"}

#: Labelled documents learned from, per label.  They also bound the lexicon.
PER_LABEL = 5000
#: Least evidence for a term, as a log-likelihood ratio.
EVIDENCE = 15.0

_TABLE = str.maketrans(HOMOGLYPHS | DIGITS)
_ACCENTS = re.compile("[̀-ͯ]")
_SYMBOL = re.compile(r"(?<=\w)[@$](?=\w)")
_WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case without accents, look-alikes and digit substitutions, words one space apart."""
    text = text.lower()
    if not text.isascii():
        text = _ACCENTS.sub("", unicodedata.normalize("NFKD", text))
    text = _SYMBOL.sub(lambda m: SYMBOLS[m[0]], text).translate(_TABLE)
    return f" {' '.join(_WORD.findall(text))} "


class Lexicon:
    """Folded terms with weights, phrases in which a term is harmless, and the decision threshold."""

    def __init__(self, weights: dict[str, float], exceptions: list[str] = (), threshold: float = 1.0) -> None:
        self.weights, self.exceptions, self.threshold = weights, list(exceptions), threshold

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        for term, weight in self.weights.items():
            found.add_word(f" {term} ", (len(term) + 1, weight))
        found.make_automaton()
        return found


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the terms outside exception phrases, per unit of log length."""
    hits, harmless = [], []
    for end, (length, weight) in automaton.iter(folded):
        (harmless if weight is None else hits).append((end - length, end, weight))
    if harmless:
        hits = _outside(hits, harmless)
    return sum(w for _, _, w in hits) / math.log2(2 + folded.count(" "))


def _outside(hits: list, harmless: list) -> list:
    """Hits not inside a harmless span; both come in order of their ends."""
    reach, kept, k = {}, [], 0
    spans = sorted(harmless)
    hits = sorted(hits)
    furthest = -1
    for hit in hits:
        while k < len(spans) and spans[k][0] <= hit[0]:
            furthest = max(furthest, spans[k][1])
            k += 1
        if furthest < hit[1]:
            kept.append(hit)
    return kept


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Lexicon:
    """Learn the lexicon from a sample of the labelled, not held-out documents.

    Each distinct pair of a word and the word before it votes once, so copies
    of one text do not make its words suspicious.  A pair seen only in clean
    documents becomes an exception phrase of its term.
    """
    prepare(spark)
    marked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = balanced_sample(marked, "toxic", per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "stands_for")  # bounded by per_label

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            before, words, toxic = [], [], []
            for text, label in zip(b["text"].to_pylist(), b["toxic"].to_pylist()):
                w = fold(text or "").split()
                pairs = set(zip(["", *w], w))
                before += [p[0] for p in pairs]
                words += [p[1] for p in pairs]
                toxic += [label] * len(pairs)
            yield pa.record_batch([pa.array(before, pa.string()), pa.array(words, pa.string()), pa.array(toxic, pa.int32())],
                                  ["before", "word", "toxic"])

    pairs = (sample.select("text", "toxic").mapInArrow(contexts, "before string, word string, toxic int")
             .groupBy("word", "before").agg(F.max("toxic").alias("bad"), F.min("toxic").alias("worst")))
    clean = F.col("worst") == 0
    words = pairs.groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum(clean.cast("int")).alias("good"),
        F.array_sort(F.collect_set(F.when((F.col("bad") == 0) & (F.col("before") != ""), F.col("before")))).alias("harmless"))
    totals = words.agg(F.sum("bad"), F.sum("good")).first()
    if not totals[0] or not totals[1]:
        return Lexicon({})
    share = totals[0] / (totals[0] + totals[1])
    n = F.col("bad") + F.col("good")
    ratio = (F.col("bad") * F.log(F.col("bad") / (n * share))
             + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - share)))).otherwise(0))
    weight = F.log((F.col("bad") + 0.5) / (totals[0] + 1)) - F.log((F.col("good") + 0.5) / (totals[1] + 1))
    terms = (words.where((F.col("bad") > 0) & (weight > 1.5) & (ratio >= EVIDENCE))
             .select("word", weight.alias("weight"), "harmless")
             .orderBy(F.desc("weight"), "word").collect())
    lexicon = Lexicon({r["word"]: r["weight"] for r in terms},
                      [f"{b} {r['word']}" for r in terms for b in r["harmless"]])
    lexicon.threshold = _threshold(densities(spark, sample, lexicon))
    return lexicon


def _threshold(scored: DataFrame) -> float:
    """The density that splits the labels best, from counts per rounded density.

    Each row counts as many times as it stands for, so errors have the shares
    of the whole table, whatever the shares in the sample.
    """
    rows = sorted((r["d"], r["toxic"], r["count"] * r["stands_for"]) for r in
                  scored.groupBy(F.round("density", 2).alias("d"), "toxic", "stands_for").count().collect())
    best, errors = 1.0, sum(n for _, toxic, n in rows if toxic)
    missed = 0
    wrong = sum(n for _, toxic, n in rows if not toxic)
    levels = sorted({d for d, _, _ in rows})
    for low, high in zip(levels, levels[1:]):
        missed += sum(n for d, toxic, n in rows if d == low and toxic)
        wrong -= sum(n for d, toxic, n in rows if d == low and not toxic)
        if missed + wrong < errors:
            best, errors = (low + high) / 2, missed + wrong
    return best


def densities(spark: SparkSession, docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with its text replaced by the term ``density``; a null text has density 0."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(lexicon)
    rest = [c for c in docs.columns if c not in ("text", "density")]
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton() if shared.value.weights else None
        for b in batches:
            found = [density(fold(t), automaton) if t and automaton else 0.0 for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in rest), pa.array(found, pa.float64())], [*rest, "density"])

    return docs.select(*rest, "text").mapInArrow(measure, ", ".join([*fields, "density double"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the held-out fifth marked.

    Repeated rows are scored alike.  Without usable labels every score is 0.
    """
    docs = read_table(spark, folder, "documents")
    lexicon = train(spark, docs, read_table(spark, folder, "labels"))
    score = F.col("density") / (F.col("density") + lexicon.threshold)
    return (densities(spark, docs.select("doc_id", held_out().alias("held_out"), "text"), lexicon)
            .select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")))
