"""Documents linked by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one set.  Blocks of documents exchange
their shingles to learn which ones other sets have; a set that shares too few of
them cannot have a partner and leaves the join.  The others are ordered with rare
shingles first and indexed by a prefix that two similar sets must both touch:
rare shingles on their own, frequent ones in pairs from a longer prefix.  Sets
that meet in the index are verified exactly, first against one centre for each
key, so a large group of near copies costs a few comparisons for each member.
Sets that still meet other groups are indexed again, by the shingles that are
rarest among them, and verified between groups only; texts that fill in the same
form without being similar hardly meet there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentional.llm import text_arrays as ta
from intentional.llm.blocks import BLOCK, answers, ask, id_blocks
from intentional.llm.components import connected
from intentional.llm.fingerprints import shingles

SHINGLE = 5
#: Least similarity, in hundredths.
PERCENT = 80
#: A shingle in more blocks than this is frequent.
FREQUENT_BLOCKS = 32
#: Ratio between the sizes that bound a band; partners lie in the same band or in neighbours.
BAND = 100 / PERCENT
#: Sizes from which frequent shingles are indexed in pairs.
PAIRED_SIZE = 16
WORD_BYTES = 6
#: Bits of a set's parity map; two maps differ in no more bits than the sets differ in shingles.
MAP_BITS = 1024
SETS, SHARED = 0, 1


def _sets(table: pa.Table, text_col: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a block: sizes of the texts' shingle sets, their signatures, and the distinct shingles in text order."""
    data, offsets = ta.text_bytes(table[text_col])
    for first, last in ta.slices(offsets):
        w = ta.words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], fold=True)
        rows, keys = shingles(w, last - first, SHINGLE)
        order = np.lexsort((keys, rows))
        rows, keys = rows[order], keys[order]
        new = np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[: rows.size]
        rows, keys = rows[new], keys[new]
        sizes = np.bincount(rows, minlength=last - first)
        sums = np.append(np.uint64(0), np.cumsum(ta.mix(keys)))
        ends = np.cumsum(sizes)
        yield sizes, ta.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), keys


def _first_holders(table: pa.Table, found: np.ndarray, text_col: str):
    """Sizes, signatures and shingles of a block, and which texts are the first with their set."""
    parts = list(_sets(table, text_col))
    sizes = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
    signatures = np.concatenate([np.zeros(0, np.uint64), *(p[1] for p in parts)])
    keys = np.concatenate([np.zeros(0, np.uint64), *(p[2] for p in parts)])
    first = np.zeros(sizes.size, bool)
    _, at = np.unique(signatures, return_index=True)
    first[at] = found % 2 == 0
    return sizes, signatures, keys, first & (sizes > 0)


def index_keys(tokens: np.ndarray, size: int, rare: int) -> np.ndarray:
    """Index keys of a set from its shared shingles in the global order, of which the first `rare` are rare.

    Two sets with a similarity of PERCENT have a common key.  Their first common
    shingle lies in both prefixes; if it is rare, it is a key.  If not, all common
    ones are frequent, and prefixes longer by the number of groups hold one more
    common shingle than there are groups, so two of them share a group.  Sets below
    PAIRED_SIZE index frequent shingles singly, and so do larger ones that can
    have such a partner.
    """
    least = -(-size * PERCENT // 100)
    alone = size - tokens.size
    prefix = size - least + 1 - alone
    if size < PAIRED_SIZE or prefix <= rare:
        return tokens[:prefix]
    # `least` is also the size of the smallest possible partner.
    keys = [tokens[: prefix if least < PAIRED_SIZE else min(prefix, rare)]]
    band = int(math.log(size) / math.log(BAND) + 1e-9)
    for label in (band, band + 1):
        groups = max(1, int(BAND ** (label - 1) / 5))
        own = tokens[rare : prefix + groups]
        of = own % np.uint64(groups)
        for group in np.unique(of):
            pairs = np.array(list(combinations(own[of == group].tolist(), 2)), np.uint64).reshape(-1, 2)
            keys.append(ta.mix(pairs.min(1) + ta.mix(pairs.max(1) + np.uint64(label))))
    return ta.distinct(np.concatenate(keys))


def parity_map(tokens: np.ndarray) -> list[int]:
    """For each of MAP_BITS classes of shingles, whether the set holds an odd number of them, as 64-bit integers."""
    odd = np.bincount((tokens % np.uint64(MAP_BITS)).astype(np.int64), minlength=MAP_BITS) % 2 == 1
    return np.packbits(odd).view(np.int64).tolist()


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: `id_col`, `n_shingles`, `signature` (null for an empty set), and for the first
    document of each set that may have a partner its shared shingles `tokens`, `rare` of them rare."""
    blocks = id_blocks(docs.select(id_col, text_col), id_col, text_col)
    n_shingles = blocks.text_bytes / WORD_BYTES

    def in_order(table: pa.Table) -> pa.Table:
        return table.sort_by(id_col)

    def signatures(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(s[1] for s in _sets(table, text_col))])

    def members(table: pa.Table, found: pa.Table) -> np.ndarray:
        sizes, _, keys, first = _first_holders(in_order(table), answers(found, SETS), text_col)
        return keys[np.repeat(first, sizes)]

    same = ask(blocks, signatures, blocks.text_bytes / 1000, short=False, part=SETS)
    shared = ask(blocks, members, n_shingles, short=True, part=SHARED, found=same)

    def partners(table: pa.Table, found: pa.Table) -> pa.Table:
        table = in_order(table)
        sizes, signature, keys, first = _first_holders(table, answers(found, SETS), text_col)
        own = keys[np.repeat(first, sizes)]
        distinct, of, count = np.unique(own, return_inverse=True, return_counts=True)
        blocks_with = answers(found, SHARED) // 2
        shared_ = ((count > 1) | (blocks_with > 1))[of] if own.size else np.zeros(0, bool)
        spread = blocks_with[of] if own.size else np.zeros(0, np.uint8)
        tokens: list[list[int] | None] = [None] * sizes.size
        rare = np.zeros(sizes.size, np.int64)
        end = 0
        for row in np.flatnonzero(first):
            begin, end = end, end + int(sizes[row])
            mine = np.flatnonzero(shared_[begin:end]) + begin
            if mine.size * 100 >= sizes[row] * PERCENT:
                order = np.lexsort((own[mine], spread[mine]))
                tokens[row] = own[mine][order].view(np.int64)
                rare[row] = np.count_nonzero(spread[mine] <= FREQUENT_BLOCKS)
        return pa.table(
            {
                id_col: table[id_col],
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "signature": pa.array(signature.view(np.int64), mask=sizes == 0),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "rare": pa.array(rare),
            }
        )

    sides = blocks.frame.groupBy(BLOCK).cogroup(blocks.meet(same.unionAll(shared)).groupBy("block"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return sides.applyInArrow(partners, f"`{id_col}` {id_type}, n_shingles long, signature long, tokens array<long>, rare long")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) of signatures whose sets are similar enough."""
    left = sets.select(F.col("signature").alias("a"), F.col("n_shingles").alias("na"), F.col("tokens").alias("ta"))
    right = sets.select(F.col("signature").alias("b"), F.col("n_shingles").alias("nb"), F.col("tokens").alias("tb"))
    common = F.size(F.array_intersect("ta", "tb"))
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= PERCENT * (F.col("na") + F.col("nb") - common)).select("a", "b")


def _index(sets: DataFrame) -> DataFrame:
    """One row (`key`, `id`, `n`, `alone`) for each index key of a set; `alone` counts the shingles outside `tokens`."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rare = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("n_shingles", "rare"))
            tokens = [np.asarray(t.values).view(np.uint64) for t in batch.column("tokens")]
            alone = pa.array(n - np.array([t.size for t in tokens], np.int64))
            keys = [index_keys(t, int(size), int(few)) for t, size, few in zip(tokens, n, rare, strict=True)]
            sizes = [k.size for k in keys]
            at = pa.array(np.repeat(np.arange(len(keys)), sizes))
            key = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            columns = [pa.array(key), *(c.take(at) for c in (batch.column("signature"), batch.column("n_shingles"), alone))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "n", "alone"])

    return sets.mapInArrow(keyed, "key long, id long, n long, alone long")


def _parity_maps(sets: DataFrame) -> DataFrame:
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.asarray(t.values).view(np.uint64) for t in batch.column("tokens")]
            maps = pa.array([parity_map(t) for t in tokens], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("signature"), maps], ["id", "map"])

    return sets.mapInArrow(mapped, "id long, map array<long>")


def recounted(sets: DataFrame) -> DataFrame:
    """The sets (`signature`, `n_shingles`, `tokens`) with shingles ordered by how many of these sets hold each one, rarest first.

    Shingles of one set only leave `tokens`, and a set that keeps too few to have
    a partner leaves the table.  What a family of texts has in common comes last.
    """
    held = sets.select("signature", "n_shingles", F.explode("tokens").alias("token"))
    shared = held.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = F.sort_array(F.collect_list(F.struct("sets", "token")))["token"].alias("tokens")
    by_set = held.join(shared, "token").groupBy("signature", "n_shingles").agg(ordered)
    return by_set.where(F.size("tokens") * 100 >= F.col("n_shingles") * PERCENT)


def prefixes(sets: DataFrame) -> DataFrame:
    """One row for each shingle `key` by which a set can first meet a similar one.

    `held` counts the set's `tokens`, `room` those from this one on: the most that
    it has in common with a set that it first meets here.
    """
    held, n = F.size("tokens"), F.col("n_shingles")
    prefix = held - F.ceil(n * PERCENT / 100).cast("int") + 1
    found = sets.select(F.col("signature").alias("id"), n.alias("n"), held.alias("held"), F.posexplode(F.slice("tokens", F.lit(1), prefix)).alias("at", "key"))
    return found.withColumn("room", F.col("held") - F.col("at")).drop("at")


def _other_groups(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Index rows with their set's `root`, for keys under which several groups meet, and each key's largest group `main`."""
    grouped = index.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    groups = grouped.groupBy("key", "root").count().groupBy("key")
    main = groups.agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("groups"))
    return grouped.join(main.where("groups > 1").select("key", "main"), "key")


def set_links(sets: DataFrame) -> DataFrame:
    """Components (`node`, `root`) of all similar sets, from rows of signature, n_shingles, tokens and rare."""
    index = _index(sets)

    def near(a: str, b: str):
        return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT

    # The set with the fewest shingles of its own is nearest to what a key's near copies derive from.
    centre = index.groupBy("key").agg(F.min(F.struct("alone", F.xxhash64("id").alias("turn"), "id", "n")).alias("c"), F.count("*").alias("sets"))
    centre = centre.where("sets > 1").select("key", F.col("c.id").alias("centre"), F.col("c.n").alias("cn"))
    met = index.join(centre, "key").where((F.col("id") != F.col("centre")) & near("n", "cn"))
    best = met.groupBy("id", "centre").count().groupBy("id").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre"))
    links = connected(_verified(best.select(F.col("id").alias("a"), F.col("centre").alias("b")), sets))
    roots = links.select(F.col("node").alias("id"), "root")
    # Similar sets that are still apart meet under a key of the first index, so both are indexed again.
    apart = _other_groups(index, roots).select(F.col("id").alias("signature")).distinct()
    left = recounted(sets.join(apart, "signature", "left_semi")).checkpoint()
    rows = _other_groups(prefixes(left), roots).join(_parity_maps(left), "id")
    return connected(_verified(_similar_pairs(rows), left).unionAll(links.toDF("a", "b")))


def _similar_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (`a`, `b`) of sets from different groups that meet under a key and may be similar.

    The smaller set of a pair must have more in common than its own prefix asks
    for, so it takes part with the first half of its prefix only.  A family that
    shares less than that has its common shingles behind that half.
    """
    outside = F.col("root") != F.col("main")
    smaller = rows.where(F.col("room") * (100 + PERCENT) >= F.col("n") * 2 * PERCENT)
    both = F.col("n") + F.col("n2")
    differ = sum((F.bit_count(F.col("map")[i].bitwiseXOR(F.col("map2")[i])) for i in range(MAP_BITS // 64)), F.lit(0))

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select("key", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "root", "held", "room", "map")))
        return left.join(right, "key").where(
            (F.struct("n", "id") < F.struct("n2", "id2"))
            & (F.col("root") != F.col("root2"))
            & (F.least("room", "room2") * (100 + PERCENT) >= both * PERCENT)
            # Twice the most shingles that both may hold, against the least that similar sets have in common.
            & ((F.col("held") + F.col("held2") - differ) * (100 + PERCENT) >= both * 2 * PERCENT)
        )

    # A key's largest group meets only sets outside it, so its members are never paired with each other.
    pairs = meet(smaller, rows.where(outside)).unionAll(meet(smaller.where(outside), rows.where(~outside)))
    return pairs.select(F.col("id").alias("a"), F.col("id2").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.8 or more, directly or over others.

    Returns one row per document: `id_col`, `n_shingles` and `component_id`, the
    smallest id in its group.  A text below five words is one shingle; null and
    empty texts have none and stand alone.  Rows of equal id are separate
    documents; null ids never name a group that has another id.
    """
    found = shingle_sets(docs, id_col, text_col).checkpoint()
    roots = set_links(found.where("tokens is not null"))
    members = found.select(id_col, "n_shingles", "signature").join(roots, F.col("signature") == F.col("node"), "left")
    members = members.select(id_col, "n_shingles", F.coalesce("root", "signature").alias("group"))
    names = members.where("group is not null").groupBy("group").agg(F.min(id_col).alias("component_id"))
    return members.join(names, "group", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
