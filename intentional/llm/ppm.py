"""Prediction by partial matching over bytes, trained on a corpus, as a score of each text.

A text is its lower-cased words, each followed by one space, and a line feed.
The context trie is a table of byte strings with their training counts: the last
byte follows the context before it.  A byte that its longest context has not seen
costs an escape to the next shorter one (method D: half a count for every
distinct byte), which leaves out the bytes that the longer context has seen.
Below the last context all bytes left are equally likely.  A word as a whole
comes before its bytes: training words have their share of all tokens, less an
escape to the byte trie.  How often to escape differs from text to text, so a
text's probability is the mean over several escape rates, which adapts to it.

Blocks of documents send their distinct strings and words with counts; counts
meet by string, probabilities are worked out by the last two context bytes, and
each block gets back the values of its own strings.  The trie is never held whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentional.llm import text_arrays as ta
from intentional.llm.blocks import BLOCK, bucket_bits, id_blocks

#: Context bytes; contexts and the byte after them fit in 64 bits.
ORDER = 5
LOWEST = 2
#: Shares of tokens that are spelled by the byte trie instead of taken as known words.
ESCAPES = (0.1, 0.3, 0.6, 0.9, 1.0)
#: Groups of the context trie, by the last two bytes of context.
BRANCHES = 128
#: Stands for the end of a text among the hashed words.
END = np.uint64(0x6A09E667F3BCC909)
WORD, STRING, PAIR = 0, 1, 2
#: Distinct words and byte strings for each byte of a block; it only sets the number of buckets.
KEYS_PER_BYTE = 0.1


def strings(data: np.ndarray, offsets: np.ndarray, w: ta.Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The string of `order` context bytes and the byte after it at each place of the texts, and each text's place count.

    `w` are the texts' words.  Texts stand apart by `order` line feeds.
    """
    length = w.end - w.start
    sizes = np.bincount(w.row, length + 1, minlength=offsets.size - 1).astype(np.int64) + 1
    stream = np.full(int(sizes.sum()) + (order - 1) * sizes.size + order, 10, np.uint8)
    inside = ta.LOWER[data[ta.in_words(data)]]
    word = np.arange(w.row.size)
    stream[np.arange(inside.size) + np.repeat(word + order * (w.row + 1), length)] = inside
    stream[np.cumsum(length) + word + order * (w.row + 1)] = 32
    codes = np.zeros(stream.size - order, np.uint64)
    for k in range(order + 1):
        codes = (codes << np.uint64(8)) | stream[k : stream.size - order + k]
    return codes[_places(sizes, order)], sizes


def _places(sizes: np.ndarray, order: int) -> np.ndarray:
    """Which codes of a stream belong to a text or its end, not to the other line feeds between texts."""
    change = np.zeros(int(sizes.sum()) + (order - 1) * sizes.size + 1, np.int8)
    ends = np.cumsum(sizes + order - 1)
    np.add.at(change, ends - (order - 1), 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1], dtype=np.int8) == 0


def log_probabilities(codes: np.ndarray, counts: np.ndarray, order: int, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each distinct string after its context.

    All strings of the trie that share the last two context bytes must be present.
    `pairs` counts each byte (column) after each single byte (row) in all of training.
    """
    levels = [(codes, counts.astype(np.float64), None)]
    for k in range(order - 1, LOWEST - 1, -1):
        shorter, up = np.unique(levels[-1][0] & np.uint64((1 << (8 * (k + 1))) - 1), return_inverse=True)
        levels.append((shorter, np.bincount(up, levels[-1][1], minlength=shorter.size), up))
    pairs = pairs.astype(np.float64)
    levels.append((np.arange(1 << 16, dtype=np.uint64), pairs.ravel(), (levels[-1][0] & np.uint64(0xFFFF)).astype(np.int64)))
    levels.append((np.arange(1 << 8, dtype=np.uint64), pairs.sum(axis=0), np.arange(1 << 16) & 0xFF))
    whole = rest = below = None
    for i in range(len(levels) - 1, -1, -1):
        strings_, seen, _ = levels[i]
        context = np.unique(strings_ >> np.uint64(8), return_inverse=True)[1]
        total = np.bincount(context, seen)[context]
        kinds = np.bincount(context, seen > 0)[context]
        if below is None:
            rest = 1 / np.maximum(256 - kinds, 1)
            shorter = np.full(seen.size, 1 / 256)
        else:
            up = levels[i + 1][2]
            old_seen, old_total, old_kinds, old_rest, old_whole = (x[up] for x in below)
            left = old_total - np.bincount(context, old_seen * (seen > 0))[context]
            fresh = old_kinds - kinds
            with np.errstate(divide="ignore", invalid="ignore"):
                rest = np.where(left <= 0, old_rest, np.where(old_seen > 0, (old_seen - 0.5) / left, 0.5 * fresh / left * old_rest))
            shorter = old_whole
        with np.errstate(divide="ignore", invalid="ignore"):
            whole = np.where(total == 0, shorter, np.where(seen > 0, (seen - 0.5) / total, 0.5 * kinds / total * rest))
        below = (seen, total, kinds, rest, whole)
    return np.log10(whole)


def text_log_probabilities(row: np.ndarray, share: np.ndarray, spelled: np.ndarray, texts: int) -> np.ndarray:
    """log10 probability of each text from its tokens' training shares and the log10 probabilities of their bytes.

    Each escape rate gives a probability of the whole text; the result is their mean.
    """
    byte = spelled * np.log(10)
    each = []
    for escape in ESCAPES:
        with np.errstate(divide="ignore"):
            token = np.logaddexp(np.log(share * (1 - escape)), byte + np.log(escape)) if share.any() else byte
        each.append(np.bincount(row, token, minlength=texts))
    return (np.logaddexp.reduce(each) - np.log(len(ESCAPES))) / np.log(10)


def _counted(keys: np.ndarray, train: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with their counts where `train` holds, and those elsewhere with 0."""
    other = ta.distinct(keys[~train])
    return [np.unique(keys[train], return_counts=True), (other, np.zeros(other.size, np.int64))]


def _slices(table: pa.Table, text_col: str, order: int):
    """For each slice of a block: its first text, word keys with an end per text, their rows, string codes and counts."""
    data, offsets = ta.text_bytes(table[text_col])
    for first, last in ta.slices(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        w = ta.words(part, own, fold=True)
        keys = np.concatenate([w.key, np.full(last - first, END)])
        yield first, last, keys, np.concatenate([w.row, np.arange(last - first)]), *strings(part, own, w, order)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    same, keys = pd.factorize(np.concatenate([k for k, _ in parts]), sort=True)
    return keys, np.bincount(same, np.concatenate([n for _, n in parts]), minlength=keys.size).astype(np.int64)


def _rows(columns: dict[str, tuple[list, pa.DataType]]) -> pa.Table:
    return pa.table({name: pa.array(values, kind) for name, (values, kind) in columns.items()})


def _dealt(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that deals keys to buckets, and each bucket's bounds in it."""
    mixed = ta.mix(keys)
    order = np.argsort(mixed)
    return order, np.searchsorted((mixed[order] >> np.uint64(64 - bits)).astype(np.int64), np.arange((1 << bits) + 1))


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text by a byte-context trie learned from the rows where `train` holds.

    Returns the input's columns and `is_train`, `n_tokens` (words and one end),
    `n_known` (tokens that training has), `train_tokens`, `base_score` (add-one
    word frequencies, with one place for an unknown word) and `score` (this
    model), both log10 probabilities of the whole text; input columns of these
    names are replaced.  Null and empty texts are just an end.  A null `train`
    counts as false.  Without training rows every byte has probability 1/256.
    """
    made = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "train_tokens": "long"}
    kept = [c for c in docs.columns if c not in (*made, "is_train", BLOCK)]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(train, F.lit(False)).alias("is_train"))
    blocks = id_blocks(docs, id_col, text_col)
    bits = bucket_bits(blocks.text_bytes * KEYS_PER_BYTE)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        learn = np.array(table["is_train"].to_pylist(), bool)
        found: dict[int, list] = {WORD: [], STRING: []}
        for first, last, keys, row, codes, sizes in _slices(table, text_col, order):
            own = learn[first:last]
            found[WORD].extend(_counted(keys, own[row]))
            found[STRING].extend(_counted(codes, np.repeat(own, sizes)))
        rows = []
        for part, parts in found.items():
            keys, counts = _merged(parts)
            if part == STRING:  # the last two bytes of every string, dealt by the first of them
                pairs = np.bincount((keys & np.uint64(0xFFFF)).astype(np.int64), counts, 1 << 16).astype(np.uint32).reshape(256, 256)
                rows += [(key[0].as_py(), PAIR, int(b), b"", pairs[b].tobytes()) for b in np.flatnonzero(pairs.any(axis=1))]
            at, edges = _dealt(keys, bits)
            for b in np.flatnonzero(np.diff(edges)):
                own = at[edges[b] : edges[b + 1]]
                rows.append((key[0].as_py(), part, int(b), keys[own].tobytes(), counts[own].astype(np.uint32).tobytes()))
        names = {"block": pa.int64(), "part": pa.int32(), "bucket": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
        return _rows({n: ([r[i] for r in rows], kind) for i, (n, kind) in enumerate(names.items())})

    sent = blocks.frame.groupBy(BLOCK).applyInArrow(send, "block long, part int, bucket int, keys binary, counts binary")
    sent = sent.repartition(max(blocks.partitions, 1 << (bits - 1)), "bucket")

    def unpacked(table: pa.Table, part: int) -> list[tuple[np.ndarray, np.ndarray]]:
        table = table.filter(pa.compute.equal(table["part"], part))
        pairs = zip(table["keys"].to_pylist(), table["counts"].to_pylist(), strict=True)
        return [(np.frombuffer(k, np.uint64), np.frombuffer(n, np.uint32)) for k, n in pairs]

    def branch(table: pa.Table) -> pa.Table:
        codes, counts = _merged(unpacked(table, STRING))
        of = (ta.mix((codes >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(BRANCHES)).astype(np.int64)
        at = np.argsort(of, kind="stable")
        edges = np.searchsorted(of[at], np.arange(BRANCHES + 1))
        full = np.flatnonzero(np.diff(edges))
        cut = [at[edges[b] : edges[b + 1]] for b in full]
        return _rows({"branch": (full, pa.int32()), "keys": ([codes[c].tobytes() for c in cut], pa.binary()), "counts": ([counts[c].tobytes() for c in cut], pa.binary())})

    def pairs_of(table: pa.Table) -> pa.Table:
        """How often each byte follows the byte that names the bucket."""
        counts = [np.frombuffer(c, np.uint32) for c in table.filter(pa.compute.equal(table["part"], PAIR))["counts"].to_pylist()]
        own = table["bucket"][:1] if counts else []
        return _rows({"byte": (own, pa.int32()), "pairs": ([np.sum(counts, axis=0, dtype=np.int64).tobytes()] if counts else [], pa.binary())})

    def model(table: pa.Table, after: pa.Table) -> pa.Table:
        pairs = np.zeros((256, 256), np.int64)
        for byte, own in zip(after["byte"].to_pylist(), after["pairs"].to_pylist(), strict=True):
            pairs[byte] = np.frombuffer(own, np.int64)
        if not table.num_rows:
            return _rows({"bucket": ([], pa.int32()), "keys": ([], pa.binary()), "answer": ([], pa.binary())})
        codes = np.concatenate([np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()])
        counts = np.concatenate([np.frombuffer(n, np.int64) for n in table["counts"].to_pylist()])
        value = log_probabilities(codes, counts, order, pairs)
        at, edges = _dealt(codes, bits)
        full = np.flatnonzero(np.diff(edges))
        cut = [at[edges[b] : edges[b + 1]] for b in full]
        return _rows({"bucket": (full, pa.int32()), "keys": ([codes[c].tobytes() for c in cut], pa.binary()), "answer": ([value[c].tobytes() for c in cut], pa.binary())})

    trie = sent.groupBy("bucket").applyInArrow(branch, "branch int, keys binary, counts binary")
    every_branch = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch")
    after = sent.groupBy("bucket").applyInArrow(pairs_of, "byte int, pairs binary").select("*", every_branch)
    trie = trie.groupBy("branch").cogroup(after.groupBy("branch")).applyInArrow(model, "bucket int, keys binary, answer binary")

    def reply(asked: pa.Table, known: pa.Table) -> pa.Table:
        """Training counts of the words and log probabilities of the strings that each block asked for."""
        asked = asked.filter(pa.compute.not_equal(asked["part"], PAIR))
        words, totals = _merged(unpacked(asked, WORD))
        codes = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k, np.uint64) for k in known["keys"].to_pylist())])
        value = np.concatenate([np.zeros(0), *(np.frombuffer(v, np.float64) for v in known["answer"].to_pylist())])
        at = np.argsort(codes)
        codes, value = codes[at], value[at]
        found = []
        for part, keys in zip(asked["part"].to_pylist(), asked["keys"].to_pylist(), strict=True):
            keys = np.frombuffer(keys, np.uint64)
            found.append((totals[np.searchsorted(words, keys)] if part == WORD else value[np.searchsorted(codes, keys)].astype(np.float32)).tobytes())
        return _rows(
            {
                "block": (asked["block"].to_pylist(), pa.int64()),
                "part": (asked["part"].to_pylist(), pa.int32()),
                "bucket": (asked["bucket"].to_pylist(), pa.int32()),
                "answer": (found, pa.binary()),
            }
        )

    def training_words(table: pa.Table) -> pa.Table:
        """Training tokens of a bucket, and how many distinct ones."""
        counts = _merged(unpacked(table, WORD))[1]
        return pa.table({"tokens": [int(counts.sum())], "kinds": [int(np.count_nonzero(counts))]})

    replies = sent.groupBy("bucket").cogroup(trie.groupBy("bucket"))
    replies = replies.applyInArrow(reply, "block long, part int, bucket int, answer binary")
    totals = sent.groupBy("bucket").applyInArrow(training_words, "tokens long, kinds long")
    totals = totals.agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds"))).scalar()
    replies = replies.withColumn("total", totals).select("block", "part", "bucket", "answer", "total.tokens", "total.kinds")

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        slices = []
        for first, last, keys, row, codes, _sizes in _slices(table, text_col, order):
            last_byte = codes & np.uint64(0xFF)
            ends = np.flatnonzero((last_byte == 32) | (last_byte == 10))
            slices.append((last - first, row, ends, last_byte[ends] == 32, {WORD: keys, STRING: codes}))
        value = {}
        for part, kind in ((WORD, np.int64), (STRING, np.float32)):
            keys = ta.distinct(np.concatenate([ta.distinct(s[4][part]) for s in slices]))
            own = found.filter(pa.compute.equal(found["part"], part)).sort_by("bucket")
            aligned = np.empty(keys.size, kind)
            aligned[_dealt(keys, bits)[0]] = np.frombuffer(b"".join(own["answer"].to_pylist()), kind)
            value[part] = pd.Index(keys), aligned
        tokens, kinds = found["tokens"][0].as_py(), found["kinds"][0].as_py()
        out = []
        for n, row, ends, is_word, own in slices:
            count, bytes_ = (value[part][1][value[part][0].get_indexer(own[part])] for part in (WORD, STRING))
            spelled = np.add.reduceat(bytes_.astype(np.float64), np.append(0, ends[:-1] + 1))
            spelled = np.concatenate([spelled[is_word], spelled[~is_word]])
            base = np.log10((count + 1.0) / (tokens + kinds + 1))
            sums = (np.bincount(row, weights, minlength=n) for weights in (None, count > 0, base))
            out.append((*sums, text_log_probabilities(row, count / max(tokens, 1), spelled, n), np.full(n, tokens)))
        table = table.drop_columns([BLOCK])
        for i, (name, kind) in enumerate(made.items()):
            values = np.concatenate([o[i] for o in out])
            table = table.append_column(name, pa.array(values.astype(np.int64) if kind == "long" else values))
        return table.select([*kept, "is_train", *made])

    types = {f.name: f.dataType.simpleString() for f in docs.schema} | made
    scored = blocks.frame.groupBy(BLOCK).cogroup(blocks.meet(replies).groupBy("block"))
    return scored.applyInArrow(score, ", ".join(f"`{c}` {types[c]}" for c in [*kept, "is_train", *made]))
