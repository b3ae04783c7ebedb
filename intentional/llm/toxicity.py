"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report or other.  Small
transducers read a clause one after another, each rewriting the symbols' weights:
negation just before an insult takes most of its weight, a target near it adds
some, a threat counts only with a target, and a clause that reports what someone
said counts half.  The insults are learned from labelled texts as words and word
beginnings, beside a short built-in list; a logistic curve, fitted to the same
texts, turns the weight of all matched clauses into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that learning reads at most; all if there are fewer.
TRAIN_ROWS = 20_000
#: Learned insults at most, by weight.
TERMS = 5_000
#: Share of toxic texts that must hold a word, and share of the texts with it that must be toxic.
MIN_SUPPORT, MIN_PRECISION = 0.01, 0.8
STEM = 5
TOXIC_FROM = 0.3

INSULTS = "idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown imbecile dumbass bastard bitch asshole".split()
THREATS = "kill hurt beat destroy shoot stab strangle burn hang".split()
TARGETS = "you your yours yourself he she they him her them his their these those people tu vous du ihr tú usted".split()
NEGATIONS = "not never isn't aren't wasn't don't doesn't without nicht kein keine jamais".split()
REPORTS = "said says wrote writes called calls claimed claims quoted reported alleged".split()
CLAUSE_MARKS = ".!?;:\n"
_CLAUSE = re.compile(f"[{CLAUSE_MARKS}]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Symbol(NamedTuple):
    """A word's part in a clause, and its weight so far."""

    kind: str
    weight: float


def negate(clause: list[Symbol]) -> list[Symbol]:
    """An insult or threat up to two words after a negation keeps a quarter of its weight."""
    since, out = 9, []
    for s in clause:
        since = 0 if s.kind == "negation" else since + 1
        out.append(s._replace(weight=s.weight / 4) if since <= 2 else s)
    return out


def aim(clause: list[Symbol]) -> list[Symbol]:
    """A target in the clause adds a quarter to insults; threats count only up to three words before one."""
    places = [i for i, s in enumerate(clause) if s.kind == "target"]
    out = []
    for i, s in enumerate(clause):
        if s.kind == "insult" and places:
            s = s._replace(weight=s.weight * 1.25)
        if s.kind == "threat" and not any(0 < p - i <= 3 for p in places):
            s = s._replace(weight=0.0)
        out.append(s)
    return out


def attribute(clause: list[Symbol]) -> list[Symbol]:
    """All that follows a verb of reporting counts half."""
    factor, out = 1.0, []
    for s in clause:
        factor = 0.5 if s.kind == "report" else factor
        out.append(s._replace(weight=s.weight * factor))
    return out


GRAMMAR = (negate, aim, attribute)


class Lexicon:
    """Insults with weights, whole or as word beginnings (a trailing *), and the closed word lists."""

    def __init__(self, learned: dict[str, float]):
        self.insults = {w: 3.0 for w in INSULTS} | learned
        self.kinds = {w: k for k, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in ws}
        self.finder = None

    def symbol(self, word: str) -> Symbol:
        """The part that a lower-case word plays."""
        weight = self.insults.get(word) or self.insults.get(f"{word[:STEM]}*")
        if weight:
            return Symbol("insult", weight)
        kind = self.kinds.get(word, "other")
        return Symbol(kind, 2.0 if kind == "threat" else 0.0)

    def clauses(self, text: str) -> Iterator[str]:
        """Clauses of a lower-case text that hold the beginning of an insult or a threat."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for term in [*self.insults, *THREATS]:
                self.finder.add_word(term.rstrip("*"), len(term.rstrip("*")))
            self.finder.make_automaton()
        done = 0
        for last, size in self.finder.iter(text):
            at = last - size + 1
            if at < done or (at and text[at - 1].isalpha()):
                continue
            begin = max(done, *(text.rfind(mark, done, at) + 1 for mark in CLAUSE_MARKS))
            end = _CLAUSE.search(text, last + 1)
            done = end.end() if end else len(text)
            yield text[begin:done]

    def weight(self, text: str | None) -> float:
        """Weight of all matched clauses of a text."""
        total = 0.0
        for clause in self.clauses((text or "").lower()):
            symbols = [self.symbol(w) for w in _WORD.findall(clause)]
            for transducer in GRAMMAR:
                symbols = transducer(symbols)
            total += sum(s.weight for s in symbols)
        return total


def learn_insults(examples: DataFrame, text_col: str, label_col: str) -> dict[str, float]:
    """Words and five-letter word beginnings that mark toxic texts, with their log odds.

    Equal texts count once, so a text with many copies teaches no more than another.
    """
    texts = examples.groupBy(text_col).agg(F.max(label_col).alias("toxic"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(r"(\p{L}+)"), 1))
    beginnings = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*"))))
    terms = texts.select("toxic", F.explode(F.concat(words, beginnings)).alias("term"))
    n_toxic = texts.agg(F.sum("toxic")).first()[0] or 0
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    counts = counts.where((F.col("t") >= max(3, MIN_SUPPORT * n_toxic)) & (F.col("t") >= MIN_PRECISION * F.col("n")))
    odds = F.log((F.col("t") + 0.5) / (F.col("n") - F.col("t") + 0.5))
    return {r.term: float(r.w) for r in counts.select("term", odds.alias("w"), "t").orderBy(F.desc("w"), "term").limit(TERMS).collect()}


def fit_curve(weights: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve on log(1 + weight), by Newton's method with a small penalty."""
    if not labels.size:
        return -3.0, 3.0
    x = np.stack([np.ones(weights.size), np.log1p(weights)], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - 0.1 * beta), -2, 2)
    return float(beta[0]), max(float(beta[1]), 0.1)


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every text from 0 to 1 for toxicity, learning from labelled rows where `train` holds.

    `train` is an expression on the label table.  Returns the input's columns, `score`
    and `predicted` (1 from 0.3 up; input columns of these names are replaced).
    Learning takes TRAIN_ROWS labelled rows at most, by a hash of their ids; rows
    with a null label are left out.  Null and empty texts get the score of a text
    without a match.  Without labels the built-in words alone decide.
    """
    docs = docs.drop("score", "predicted")
    sample = labels.where(train & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    sample = sample.groupBy(id_col).agg(F.max(label_col).alias("__label"))
    sample = sample.orderBy(F.xxhash64(id_col), id_col).limit(TRAIN_ROWS)
    examples = docs.select(id_col, text_col).where(f"`{text_col}` is not null").join(F.broadcast(sample), id_col)
    lexicon = Lexicon(learn_insults(examples, text_col, "__label"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([lexicon.weight(t) for t in batch.column(0).to_pylist()], pa.float64()), batch.column(1).cast(pa.int64())], ["weight", "label"])

    seen = examples.select(text_col, "__label").mapInArrow(weigh, "weight double, label long").groupBy("weight", "label").count().collect()
    points = np.array([(r.weight, r.label) for r in seen for _ in range(r["count"])]).reshape(-1, 2)
    intercept, slope = fit_curve(points[:, 0], points[:, 1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.array([lexicon.weight(t) for t in batch.column(text_col).to_pylist()], float)
            scores = 1 / (1 + np.exp(-(intercept + slope * np.log1p(weights))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))], [*batch.schema.names, "score", "predicted"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{types}, score double, predicted int")
