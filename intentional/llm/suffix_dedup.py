"""Removal of every byte that lies in a long string found more than once.

A suffix array shows repeats as neighbours that share their first `length`
bytes.  This one is built blockwise so that memory stays bounded:

1. A difference cover picks sample places so that any two suffixes reach sampled
   places after the same number of steps below its period.  The samples'
   strings are ranked first, over all documents: alone, or tied with another.
2. A suffix can only share `length` bytes with another if it reaches a tied
   sample within one period, which rules out most suffixes without sorting them.
   Of equal texts only the first takes part; all of them are repeats anyway.
3. The remaining suffixes go to buckets and each bucket is sorted on its own.
   The key is a 64-bit hash of the first `length` bytes, so a tie is settled in
   one step however long it is.

Within a block, one slice of texts is worked on at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentional.llm import text_arrays as ta
from intentional.llm.blocks import BLOCK, answers, ask, id_blocks

LENGTH = 400
#: Perfect difference sets by period: each nonzero remainder is one difference of two members.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    31: (1, 5, 11, 24, 25, 27),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    273: (0, 1, 3, 7, 15, 31, 63, 90, 116, 127, 136, 181, 194, 204, 233, 238, 255),
}
TEXTS, SAMPLES, SUFFIXES = 0, 1, 2
#: Share of suffixes expected to reach a tied sample; it only sets the number of buckets.
TIED_SHARE = 0.2
#: Name of the column with a hash of the whole text, 0 for one shorter than `length`.
TEXT_KEY = "__text_key"


def cover_for(length: int) -> tuple[int, np.ndarray]:
    """The longest cover period up to 3/4 of the length, and which places in it are sampled."""
    period = max(p for p in COVERS if p == 1 or 4 * p <= 3 * length)
    return period, np.array(COVERS[period])


def _slices(table: pa.Table, text_col: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The texts of a block a slice at a time: first and last text, their bytes and offsets."""
    data, offsets = ta.text_bytes(table[text_col])
    for first, last in ta.slices(offsets):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def _joined(found: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *found])


def _tied(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which keys of a block occur again, in it or in another block."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0)[: keys.size])
    count = np.diff(np.append(first, keys.size))
    tied = np.zeros(keys.size, bool)
    tied[order] = np.repeat((count > 1) | (found >= 4), count)
    return tied


def _copies(table: pa.Table, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which texts of a block have an equal one anywhere, and which of them an earlier one stands for."""
    texts = _text_keys(table)
    keys, at, same, count = np.unique(texts, return_index=True, return_inverse=True, return_counts=True)
    if not keys.size:
        return np.zeros(0, bool), np.zeros(0, bool)
    found = answers(found, TEXTS)
    later = np.ones(texts.size, bool)
    later[at[found % 2 == 0]] = False
    return ((count > 1) | (found >= 4))[same] & (texts > 0), later & (texts > 0)


def _text_keys(table: pa.Table) -> np.ndarray:
    return table[TEXT_KEY].to_numpy().astype(np.int64).view(np.uint64)


def _samples(own: np.ndarray, alone: np.ndarray, length: int) -> np.ndarray:
    """Sampled places of the texts that take part, from which a sample's string fits into the text."""
    period, cover = cover_for(length)
    size, reach = np.diff(own), length - period + 1
    rounds = np.where(alone & (size >= length), (size - reach) // period + 1, 0)
    begin = np.repeat(own[:-1] - period * (np.cumsum(rounds) - rounds), rounds) + period * np.arange(rounds.sum())
    at = (begin[:, None] + cover).ravel()
    return at[at <= np.repeat(own[1:] - reach, rounds * cover.size)]


def _sample_keys(table: pa.Table, later: np.ndarray, text_col: str, length: int) -> np.ndarray:
    reach = length - cover_for(length)[0] + 1
    return _joined([
        ta.byte_windows(ta.prefix_sums(ta.byte_values(data)), _samples(own, ~later[first:last], length), reach)
        for first, last, data, own in _slices(table, text_col)])


def _suffixes(table: pa.Table, found: pa.Table, text_col: str, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The suffixes that reach a tied sample within one period: their places in each slice, and all their hashes."""
    later = _copies(table, found)[1]
    tied = _tied(_sample_keys(table, later, text_col, length), answers(found, SAMPLES))
    period, done, places, keys = cover_for(length)[0], 0, [], []
    for first, last, data, own in _slices(table, text_col):
        at = _samples(own, ~later[first:last], length)
        done, at = done + at.size, at[tied[done : done + at.size]]
        text = np.searchsorted(own, at, "right") - 1
        low, high = np.maximum(own[text], at - period + 1), np.minimum(at, own[text + 1] - length)
        # Both bounds ascend, so what an earlier sample covers is cut off the next one.
        low = np.maximum(low, np.append(0, high[:-1] + 1)[: high.size])
        size = np.maximum(high - low + 1, 0)
        places.append(np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum()))
        if size.any():
            keys.append(ta.byte_windows(ta.prefix_sums(ta.byte_values(data)), places[-1], length))
    return places, _joined(keys)


def _without(data: np.ndarray, own: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts without the given ranges, and how many bytes each has lost."""
    change = np.zeros(data.size + 1, np.int32)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1], dtype=np.int32) == 0
    before = np.append(0, np.cumsum(kept, dtype=np.int64))[own]
    texts = pa.Array.from_buffers(pa.large_binary(), own.size - 1, [None, pa.py_buffer(before), pa.py_buffer(data[kept])])
    return texts.cast(pa.binary()), np.diff(own) - np.diff(before)


def _whole_characters(data: np.ndarray, own: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend ranges to all bytes of the UTF-8 characters that they touch."""
    inside = np.append((data & 0xC0) == 0x80, False)
    while (back := inside[begin] & (begin > own[text])).any():
        begin = begin - back
    while (on := inside[end] & (end < own[text + 1])).any():
        end = end + on
    return begin, end


def _without_repeats(table: pa.Table, found: pa.Table, text_col: str, length: int) -> pa.Table:
    places, keys = _suffixes(table, found, text_col, length)
    tied, done, copied = _tied(keys, answers(found, SUFFIXES)), 0, _copies(table, found)[0]
    columns = {name: [] for name in (text_col, "kept_bytes", "n_bytes", "n_removed", "n_spans")}
    for (first, last, data, own), at in zip(_slices(table, text_col), places, strict=True):
        done, at = done + at.size, at[tied[done : done + at.size]]
        text = np.searchsorted(own, at, "right") - 1
        at, text = at[~copied[first:last][text]], text[~copied[first:last][text]]
        # Strings that touch or overlap within a text form one span; a text with a copy is one span.
        new = np.append(True, (np.diff(at) > length) | (np.diff(text) > 0))[: at.size]
        whole = np.flatnonzero(copied[first:last])
        begin = np.append(at[new], own[:-1][whole])
        end = np.append(at[np.append(new[1:], True)[: at.size]] + length, own[1:][whole])
        text = np.append(text[new], whole)
        kept, lost = _without(data, own, begin, end)
        spans = np.bincount(text, minlength=last - first)
        rest = _without(data, own, *_whole_characters(data, own, text, begin, end))[0].cast(pa.string())
        for column, values in zip(columns.values(), (rest, kept, np.diff(own), lost, spans)):
            column.append(values if isinstance(values, pa.Array) else pa.array(values.astype(np.int64)))
    table = table.drop_columns([BLOCK, text_col, TEXT_KEY])
    for (name, values), kind in zip(columns.items(), (pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64())):
        table = table.append_column(name, pa.chunked_array(values, kind))
    return table


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that starts anywhere else too.

    All copies go, the first included, and copies within one text or overlapping
    each other count; strings never cross texts and are judged on the input.
    Returns the input's columns plus `kept_bytes` (what is left, which may hold
    part of a character), `n_bytes`, `n_removed` and `n_spans` (maximal removed
    runs); input columns of these names are replaced.  `text_col` holds what is
    left without characters that lost a byte.  Null and empty texts give an empty
    text and zeros; texts shorter than `length` stay whole.
    """
    made = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*made, BLOCK, TEXT_KEY)
    key = F.when(F.octet_length(text_col) >= length, F.xxhash64(text_col)).otherwise(0)
    blocks = id_blocks(docs.withColumn(TEXT_KEY, key), id_col, text_col)
    period, cover = cover_for(length)
    n_samples = blocks.text_bytes * cover.size / period

    def samples(docs_of: pa.Table, found: pa.Table) -> np.ndarray:
        return _sample_keys(docs_of, _copies(docs_of, found)[1], text_col, length)

    def candidates(docs_of: pa.Table, found: pa.Table) -> np.ndarray:
        return _suffixes(docs_of, found, text_col, length)[1]

    only_keys = replace(blocks, frame=blocks.frame.select(BLOCK, TEXT_KEY))  # the texts stay where they are
    texts = ask(only_keys, _text_keys, blocks.text_bytes / 1000, short=False, part=TEXTS)
    ranks = ask(blocks, samples, n_samples, short=True, part=SAMPLES, found=texts)
    known = texts.unionAll(ranks)
    ties = ask(blocks, candidates, blocks.text_bytes * TIED_SHARE, short=False, part=SUFFIXES, found=known)
    rest = [f for f in blocks.frame.schema if f.name not in (BLOCK, TEXT_KEY, text_col)]
    schema = ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), f"`{text_col}` string", "kept_bytes binary", "n_bytes long", "n_removed long", "n_spans long"]
    )

    def cut(docs_of: pa.Table, found: pa.Table) -> pa.Table:
        return _without_repeats(docs_of, found, text_col, length)

    sides = blocks.frame.groupBy(BLOCK).cogroup(blocks.meet(known.unionAll(ties)).groupBy("block"))
    return sides.applyInArrow(cut, schema).select(*(F.col(f"`{c}`") for c in docs.columns), *made)
