"""Removal of long word passages that an earlier document already holds.

Each run of `window` consecutive words gets a Rabin-Karp hash.  Blocks of
documents exchange their distinct hashes to learn which ones begin in an earlier
block; repeats inside a block are seen in place.  Repeated windows then merge
into maximal intervals of words to remove.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentional.llm import text_arrays as ta
from intentional.llm.blocks import BLOCK, answers, ask, id_blocks

WINDOW = 50
#: A word with the white space after it.
SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
#: Bytes of text for each word, at the least usual; it only sets the number of buckets.
WORD_BYTES = 6


def _window_keys(table: pa.Table, text_col: str, window: int) -> np.ndarray:
    data, offsets = ta.text_bytes(table[text_col])
    found = [np.zeros(0, np.uint64)]
    for first, last in ta.slices(offsets):
        begin = offsets[first]
        w = ta.words(data[begin : offsets[last]], offsets[first : last + 1] - begin, fold=False)
        found.append(ta.windows(w.key, w.row, window)[1])
    return np.concatenate(found)


def _repeats(table: pa.Table, found: np.ndarray, id_col: str, text_col: str, window: int, keep_spacing: bool) -> pa.Table:
    """Kept text and word counts of a block whose rows are in the order of their ids."""
    data, offsets = ta.text_bytes(table[text_col])
    ids = table[id_col].combine_chunks()
    ids = np.unique(ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), return_inverse=True)[1]
    parts = []
    for first, last in ta.slices(offsets):
        begin = offsets[first]
        w = ta.words(data[begin : offsets[last]], offsets[first : last + 1] - begin, fold=False)
        parts.append((first, last, np.bincount(w.row, minlength=last - first), *ta.windows(w.key, w.row, window), w.row))
    keys = np.concatenate([np.zeros(0, np.uint64), *(p[4] for p in parts)])
    owner = np.concatenate([np.zeros(0, np.int64), *(ids[p[0] + p[5][p[3]]] for p in parts)])
    _, at, same = np.unique(keys, return_index=True, return_inverse=True)
    gone = (found[same] % 2 == 1) | (owner[at][same] < owner) if keys.size else np.zeros(0, bool)
    kept, n_words, n_removed, done = [], [], [], 0
    for first, last, sizes, starts, own, _ in parts:
        cut = ta.covered(starts[gone[done : done + own.size]], window, int(sizes.sum()))
        done += own.size
        ends = np.cumsum(sizes)
        lost = np.add.reduceat(np.append(cut, False), ends - sizes) * (sizes > 0)
        for row in range(first, last):
            text = data[offsets[row] : offsets[row + 1]].tobytes()
            if keep_spacing and not lost[row - first]:
                kept.append(text)
                continue
            text = SPACED_WORD.findall(text) if keep_spacing else text.split()
            if lost[row - first]:
                end = ends[row - first]
                text = compress(text, ~cut[end - sizes[row - first] : end])
            kept.append((b"" if keep_spacing else b" ").join(text))
        n_words.append(sizes)
        n_removed.append(lost)
    table = table.drop_columns([BLOCK, text_col])
    table = table.append_column(text_col, pa.array(kept, pa.binary()).cast(pa.string()))
    for name, values in (("n_words", n_words), ("n_removed", n_removed)):
        table = table.append_column(name, pa.array(np.concatenate(values).astype(np.int64), pa.int64()))
    return table


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             keep_spacing: bool = False) -> DataFrame:
    """Cut every word covered by a run of `window` words that also begins in a document with a smaller id.

    Returns the input's columns with the kept words, joined by one space (or, with
    `keep_spacing`, each with the white space that followed it), in `text_col`, plus `n_words` and `n_removed` (input columns of these names are
    replaced).  Windows are judged on the input.  Null and empty texts give an
    empty text and zeros; texts shorter than the window stay whole; rows of equal
    id never cut each other; a null id counts as the smallest.
    """
    blocks = id_blocks(docs.drop("n_words", "n_removed"), id_col, text_col)
    found = ask(blocks, lambda t: _window_keys(t, text_col, window), blocks.text_bytes / WORD_BYTES, short=False)
    rest = [f for f in blocks.frame.schema if f.name not in (BLOCK, text_col)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), f"`{text_col}` string", "n_words long", "n_removed long"])

    def cut(docs_of: pa.Table, answers_of: pa.Table) -> pa.Table:
        order = pc.sort_indices(docs_of[id_col], null_placement="at_start")
        return _repeats(docs_of.take(order), answers(answers_of, 0), id_col, text_col, window, keep_spacing)

    sides = blocks.frame.groupBy(BLOCK).cogroup(blocks.meet(found).groupBy("block"))
    return sides.applyInArrow(cut, schema).select(*(F.col(f"`{c}`") for c in docs.drop("n_words", "n_removed", BLOCK).columns), "n_words", "n_removed")
