"""Benchmark items that training texts contain, found through a BM25 index of the items.

The index holds each item term's share of the item's own BM25 score, so a
passage with the whole item scores 1.  Every training passage is a query of a
block-max WAND search: a cursor runs along the list of each of its terms to the
next item that the lists' largest shares could bring to the threshold, and the
block of items around it is scored only if the largest shares within the block
could do so too.  Terms that could not reach half
the threshold together in any item have no lists; what they may add is the item's
floor.  All passages of a slice of text move their cursors at the same time.
Items that pass are verified on the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentional.llm import text_arrays as ta

#: Share of an item's own score that retrieves it.
THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE = 5
#: Items that are scored or passed over together.
ITEM_BLOCK = 256
K1, B = 1.2, 0.75
#: Bytes of benchmark text in one index; a larger benchmark is searched part by part.
INDEX_BYTES = 16 << 20
MATCHES = "item_id long, bm25_share double, question_overlap double, answer_overlap double"


class Item(NamedTuple):
    """One benchmark item: id, terms with their shares of the score, shingles of all of it, its question and its answer."""

    key: int
    terms: np.ndarray
    shares: np.ndarray
    whole: np.ndarray
    question: np.ndarray
    answer: np.ndarray
    words: int


class Index(NamedTuple):
    """Items, and for each of `terms` a list of the items that hold it.

    The lists stand one after the other from entry `first`.  Each ends with the
    number of items, an entry without a share, and so does one more, empty list.
    """

    items: list[Item]
    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    share: np.ndarray
    #: List of each entry, and the largest share in that list and in its part for the entry's block of items.
    of: np.ndarray
    top: np.ndarray
    block_top: np.ndarray
    #: Most that terms without a list add to an item's score, one row for each block of items.
    floor: np.ndarray
    stride: int


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: the answer is its last sentence, empty if there is only one."""
    parts = re.split(r"(?<=[.?!])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _words(text: str) -> ta.Words:
    data = np.frombuffer(text.encode(), np.uint8)
    return ta.words(data, np.array([0, data.size]), fold=True)


def _shingles(keys: np.ndarray) -> np.ndarray:
    length = min(SHINGLE, keys.size)
    return ta.distinct(ta.windows(keys, np.zeros(keys.size, np.int64), length)[1]) if length else keys


def build_index(rows: list[tuple[int, str]], threshold: float = THRESHOLD) -> Index:
    """BM25 index of (id, text) items; items without a word are left out."""
    texts = [(key, text, _words(text).key) for key, text in sorted(rows) if text and text.split()]
    df = Counter(int(t) for _, _, words in texts for t in np.unique(words))
    average = sum(w.size for _, _, w in texts) / max(1, len(texts))
    items = []
    for key, text, words in texts:
        terms, tf = np.unique(words, return_counts=True)
        idf = np.array([np.log1p((len(texts) - df[int(t)] + 0.5) / (df[int(t)] + 0.5)) for t in terms])
        value = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * words.size / average))
        question, answer = (_shingles(_words(part).key) for part in split_item(text))
        items.append(Item(key, terms, value / value.sum(), _shingles(words), question, answer, words.size))
    none = np.zeros(0)
    holder = np.repeat(np.arange(len(items)), [i.terms.size for i in items])
    terms, of = np.unique(np.concatenate([none.astype(np.uint64), *(i.terms for i in items)]), return_inverse=True)
    share = np.concatenate([none, *(i.shares for i in items)])
    order = np.lexsort((holder, of))
    first = np.append(0, np.cumsum(np.bincount(of, minlength=terms.size)))
    # The most frequent terms get no list while no item could pass on them alone.
    floor, listed = np.zeros(len(items)), np.ones(terms.size, bool)
    for t in np.argsort(first[:-1] - first[1:], kind="stable"):
        own = order[first[t] : first[t + 1]]
        if (floor[holder[own]] + share[own]).max() >= threshold / 2:
            break
        floor[holder[own]] += share[own]
        listed[t] = False
    entries = order[listed[of[order]]]
    lists = np.cumsum(listed) - 1
    n_lists = int(listed.sum())
    of = np.concatenate([lists[of[entries]], np.arange(n_lists + 1)])
    item = np.concatenate([holder[entries], np.full(n_lists + 1, len(items))])
    share = np.concatenate([share[entries], np.zeros(n_lists + 1)])
    order = np.lexsort((item, of))
    of, item, share = of[order], item[order], share[order]
    first = np.searchsorted(of, np.arange(n_lists + 1))
    begin = np.flatnonzero(np.append(True, (np.diff(of) > 0) | (np.diff(item // ITEM_BLOCK) > 0)))
    return Index(
        items, terms[listed], first, item, share, of, np.maximum.reduceat(share, first)[of] * (item < len(items)),
        np.repeat(np.maximum.reduceat(share, begin), np.diff(np.append(begin, of.size))),
        np.append(floor, np.zeros(-len(items) % ITEM_BLOCK)).reshape(-1, ITEM_BLOCK),
        max((i.words for i in items), default=1),
    )


def _pivots(index: Index, cursors: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `cursors` (one for each passage, with the first entries of its terms' lists) and items that may reach the threshold together."""
    n = len(index.items)
    # Entries ascend by list, then item, so one search moves any number of cursors to the next item from a given one.
    places = index.of * np.int64(n + 1) + index.item
    block_floor = index.floor.max(1)
    need = threshold - block_floor.max() - 1e-9
    row = np.arange(cursors.shape[0])
    while row.size:
        cursors = np.take_along_axis(cursors, np.argsort(index.item[cursors], axis=1), 1)
        enough = np.cumsum(index.top[cursors], axis=1) >= need
        alive = enough[:, -1]
        row, cursors, enough = row[alive], cursors[alive], enough[alive]
        at = index.item[cursors]
        pivot = at[np.arange(row.size), enough.argmax(1)]
        block = pivot // ITEM_BLOCK
        end = np.minimum((block + 1) * ITEM_BLOCK, n)
        near = at < end[:, None]
        r, _ = np.nonzero(near)
        lists = index.of[cursors[near]] * np.int64(n + 1)
        entry, after = np.searchsorted(places, lists + pivot[r]), np.searchsorted(places, lists + end[r])
        cursors[near] = after
        bound = np.bincount(r, index.block_top[entry] * (entry < after), minlength=row.size) + block_floor[block]
        scored = bound >= threshold - 1e-9
        slot = np.cumsum(scored) - 1
        own = scored[r]
        sizes = (after - entry)[own]
        entries = np.arange(sizes.sum()) + np.repeat(entry[own] - (np.cumsum(sizes) - sizes), sizes)
        cell = np.repeat(slot[r[own]] * ITEM_BLOCK, sizes) + index.item[entries] % ITEM_BLOCK
        score = np.bincount(cell, index.share[entries], minlength=int(scored.sum()) * ITEM_BLOCK).reshape(-1, ITEM_BLOCK)
        passage, item = np.nonzero(score + index.floor[block[scored]] >= threshold - 1e-9)
        yield row[scored][passage], block[scored][passage] * ITEM_BLOCK + item


def _possible(index: Index, passage: np.ndarray, term: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of a passage (ascending, each with its terms) and an item that may reach the threshold."""
    names, begin, sizes = np.unique(passage, return_index=True, return_counts=True)
    found = []
    # Passages with about as many terms form one table, so that padding at most doubles it.
    width = np.ceil(np.log2(sizes)).astype(np.int64)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        column = np.arange(1 << int(w))
        filled = column < sizes[own][:, None]
        cursors = np.full(filled.shape, index.item.size - 1)
        cursors[filled] = index.first[term[(begin[own][:, None] + column)[filled]]]
        for row, item in _pivots(index, cursors, threshold):
            found += zip(names[own[row]].tolist(), item.tolist(), strict=True)
    return sorted(found)


def search(index: Index, w: ta.Words, texts: int, threshold: float = THRESHOLD) -> list[tuple[int, int, float]]:
    """(text, item number, score) of the items that some passage of a text brings to the threshold.

    Passages are twice as long as the longest item and overlap by half, so every
    item that a text contains lies whole in one of them.
    """
    if not index.terms.size or not w.key.size:
        return []
    at = np.searchsorted(index.terms, w.key)
    at[at == index.terms.size] = 0
    hit = np.flatnonzero(index.terms[at] == w.key)
    begin = np.searchsorted(w.row, np.arange(texts))
    piece = (np.arange(w.row.size) - begin[w.row]) // index.stride
    pieces = np.bincount(w.row, minlength=texts) // index.stride + 2
    base = np.cumsum(pieces) - pieces
    # A word of piece p belongs to the passages that begin at p - 1 and at p; numbers are shifted by one.
    passage = np.concatenate([base[w.row[hit]] + piece[hit], base[w.row[hit]] + piece[hit] + 1])
    n = np.int64(index.terms.size)
    query = np.unique(passage * n + np.tile(at[hit], 2))
    found: dict[tuple[int, int], float] = {}
    for number, i in _possible(index, query // n, query % n, threshold):
        row = int(np.searchsorted(base, number, "right")) - 1
        a = int(begin[row]) + (number - int(base[row]) - 1) * index.stride
        b = int(begin[row + 1]) if row + 1 < texts else w.key.size
        words = w.key[max(a, int(begin[row])) : min(a + 2 * index.stride, b)]
        score = float(index.items[i].shares[np.isin(index.items[i].terms, words)].sum())
        if score >= threshold - 1e-9:
            found[row, i] = max(score, found.get((row, i), 0.0))
    return [(row, i, score) for (row, i), score in sorted(found.items())]


def _overlap(part: np.ndarray, words: np.ndarray) -> float:
    """Share of a part's shingles that a text's words contain; 1 for an empty part."""
    return float(np.isin(part, _pool(words, part)).mean()) if part.size else 1.0


def _pool(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    # A part of fewer words than a shingle is one window of its own length, so all short lengths are tried.
    lengths = [SHINGLE] if part.size > 1 else range(1, SHINGLE + 1)
    return np.concatenate([ta.windows(words, np.zeros(words.size, np.int64), n)[1] for n in lengths])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, overlap: float = OVERLAP
) -> DataFrame:
    """Every (document, benchmark item) where the document contains the item's question and answer.

    Returns `id_col`, `item_id`, `bm25_share` (best passage's score as a share of
    the item's own), `question_overlap` and `answer_overlap` (shares of their
    five-word shingles in the document).  An item matches if the document has at
    least `overlap` of the shingles of the question, of the answer and of both together;
    one without an answer, of the question.  Null and empty
    texts and items match nothing; repeated document rows repeat their matches;
    of repeated item ids each distinct text counts.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    id_type = docs.schema[id_col].dataType.simpleString()
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        index = build_index([tuple(r) for r in own.collect()], threshold)

        def match(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                data, offsets = ta.text_bytes(batch.column(1))
                for first, last in ta.slices(offsets):
                    w = ta.words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], fold=True)
                    for row, i, score in search(index, w, last - first, threshold):
                        words, item = w.key[slice(*np.searchsorted(w.row, [row, row + 1]))], index.items[i]
                        shares = _overlap(item.question, words), _overlap(item.answer, words)
                        if min(shares) >= overlap and _overlap(item.whole, words) >= overlap:
                            rows.append((first + row, item.key, min(score, 1.0), *shares))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
                names = [id_col, "item_id", "bm25_share", "question_overlap", "answer_overlap"]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True))], names)

        matches = docs.select(id_col, text_col).mapInArrow(match, f"`{id_col}` {id_type}, {MATCHES}")
        found = matches if found is None else found.unionAll(matches)
    return found
