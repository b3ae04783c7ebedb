"""Language identification with high-dimensional random vectors.

Every letter has a random vector of +1 and -1.  A three-letter sequence binds
them: the first rotated by two places, the second by one, multiplied place by
place.  A text bundles its sequences into one sum, a language bundles its
training texts, and the language with the nearest direction (cosine) is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.llm import text_arrays as ta

DIMENSIONS = 1024
#: Letter sequences bound and added up at once.
SEQUENCES = 4096
UNKNOWN = "und"
#: Languages whose profiles a task holds: one for each distinct label, so a label set is small by nature.
MAX_LANGUAGES = 10_000


@lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@lru_cache(1 << 15)
def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a letter, or of a word boundary (0)."""
    return np.random.default_rng([7, letter]).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def bundles(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of its letter sequences' vectors, each weighted by the root of its count."""
    texts = [t.lower() for t in texts]
    sizes = np.array([len(t) + 1 for t in texts])
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_is_letter()[points], points, 0)
    row = np.repeat(np.arange(len(texts) + 1), np.append(sizes, 1))
    keep = np.append(True, (points[1:] > 0) | (points[:-1] > 0))
    points, row = points[keep], row[keep]
    letters = np.unique(np.append(points, 0).astype(np.uint32))
    code = np.searchsorted(letters, points)
    middle = np.flatnonzero(code[1:-1] > 0) + 1
    n = letters.size
    sequence = (code[middle - 1] * n + code[middle]) * n + code[middle + 1]
    kinds, of = np.unique(sequence, return_inverse=True)
    pair, count = np.unique(row[middle] * np.int64(max(kinds.size, 1)) + of, return_counts=True)
    vector = np.stack([letter_vector(int(x)) for x in letters])
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    of_text, kind = pair // max(kinds.size, 1), pair % max(kinds.size, 1)
    by_kind = np.argsort(kind, kind="stable")
    edges = np.searchsorted(kind[by_kind], np.arange(0, kinds.size + SEQUENCES, SEQUENCES))
    for first, a, b in zip(range(0, kinds.size, SEQUENCES), edges[:-1], edges[1:]):
        part, some = kinds[first : first + SEQUENCES], by_kind[a:b]
        bound = np.roll(vector[part // (n * n)], 2, 1) * np.roll(vector[part // n % n], 1, 1) * vector[part % n]
        # Only texts that hold one of these sequences get a row.
        own, row = np.unique(of_text[some], return_inverse=True)
        weight = np.zeros((own.size, part.size), np.float32)
        weight[row, kind[some] - first] = np.sqrt(count[some])
        sums[own] += weight @ bound.astype(np.float32)
    return sums


def _bundled(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Slices of a batch with the direction of each text; zeros for texts without a letter."""
    texts = [t or "" for t in batch.column(text_col).to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    for first, last in ta.slices(offsets, ta.SLICE_BYTES // 2):
        sums = bundles(texts[first:last])
        yield first, last, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """One row per language: `lang` and `profile`, the mean direction of its texts.  Null languages and texts are left out."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        counts: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(lang_col).to_pylist(), object)
            for first, last, directions in _bundled(batch, text_col):
                for lang in set(langs[first:last]):
                    own = langs[first:last] == lang
                    sums[lang] = sums.get(lang, 0) + directions[own].sum(0, np.float64)
                    counts[lang] = counts.get(lang, 0) + int(own.sum())
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "n": pa.array(list(counts.values()), pa.int64()), "sum": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))}
        )

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    parts = known.mapInArrow(partial, "lang string, n long, sum array<double>")
    total = parts.groupBy("lang").agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("sum")).alias("sum"))
    return total.select("lang", F.transform(vector_to_array("sum"), lambda x: x / F.col("n")).alias("profile"))


def identify_languages(docs: DataFrame, train: Column, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Predict each text's language from the rows where `train` holds and `lang_col` is set.

    Returns the input's columns plus `lang_pred` and `score`, the cosine between
    text and language as 0 to 1 (input columns of these names are replaced).
    Texts that are null or without a letter, and all texts if nothing was
    learned, get "und" and 0.  Equal cosines take the first language by name.
    """
    docs = docs.drop("lang_pred", "score")
    profiles = language_profiles(docs.where(F.coalesce(train, F.lit(False))), lang_col, text_col)
    learned = sorted((r.lang, r.profile) for r in profiles.limit(MAX_LANGUAGES + 1).collect())
    if len(learned) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has over {MAX_LANGUAGES} values")
    langs = [lang for lang, _ in learned]
    directions = np.array([p for _, p in learned], np.float32).reshape(len(langs), DIMENSIONS)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, _, text in _bundled(batch, text_col) if langs else ():
                near = text @ directions.T
                best = near.argmax(1)
                some = text.any(1)
                names += [langs[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)]
                scores += np.where(some, np.clip(near[np.arange(best.size), best], 0, 1), 0).tolist()
            names, scores = names or [UNKNOWN] * batch.num_rows, scores or [0.0] * batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{types}, lang_pred string, score double")
