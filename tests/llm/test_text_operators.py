"""Text operators against plain versions on small made-up documents, odd rows included."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from intentional.llm import blocks, decontaminate, fingerprints, page_text, ppm, shingle_join, text_arrays, toxicity
from intentional.llm.components import connected
from intentional.llm.decontaminate import benchmark_matches
from intentional.llm.fingerprints import fingerprint, likeness
from intentional.llm.language_vectors import bundles, identify_languages
from intentional.llm.mixing import entropy, mix_sources, temperature_exponent, weights_for
from intentional.llm.page_text import extract_main_text
from intentional.llm.ppm import score_texts
from intentional.llm.shingle_join import near_duplicate_groups
from intentional.llm.suffix_dedup import COVERS, remove_repeated_strings
from intentional.llm.toxicity import score_toxicity
from intentional.llm.window_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double"


def made_up_documents():
    """Invented words; copies, near copies, shared passages, nulls, empty and odd texts, repeated rows."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6)))
    passage = [word() for _ in range(12)]
    texts = [" ".join(word() for _ in range(pick.randint(1, 60))) for _ in range(60)]
    texts += [f"{texts[i]} {' '.join(passage)}  {texts[i + 1]}" for i in range(20)]
    texts += texts[:5] + [texts[60].replace("a", "A", 1), texts[61] + " end", "x", "x", "", None, " \n\t", "a b c", "é" * 90]
    rows = [(i, t, "en", f"s{i % 3}", 7, 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[2], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


def by_id(frame, *columns):
    return sorted((tuple(r) for r in frame.select("doc_id", *columns).collect()), key=str)


def test_passages_match_plain_removal(docs):
    n, first, want = 6, {}, []
    rows = sorted(((-1 if r[0] is None else r[0], r[1] or "") for r in made_up_documents()))
    for i, text in rows:
        words = text.encode().split()
        for k in range(len(words) - n + 1):
            first.setdefault(tuple(words[k : k + n]), i)
    for i, text in rows:
        words = text.encode().split()
        cut = {j for k in range(len(words) - n + 1) if first[tuple(words[k : k + n])] < i for j in range(k, k + n)}
        want.append((None if i < 0 else i, b" ".join(w for j, w in enumerate(words) if j not in cut).decode(), len(words), len(cut)))
    got = by_id(remove_repeated_passages(docs, window=n), "text", "n_words", "n_removed")
    assert got == sorted(want, key=str)
    assert any(w[3] for w in want)


def test_strings_match_plain_removal(docs):
    length, seen, want = 40, {}, []
    rows = [(r[0], (r[1] or "").encode()) for r in made_up_documents()]
    for _, text in rows:
        for k in range(len(text) - length + 1):
            seen[text[k : k + length]] = seen.get(text[k : k + length], 0) + 1
    for i, text in rows:
        cut = {j for k in range(len(text) - length + 1) if seen[text[k : k + length]] > 1 for j in range(k, k + length)}
        spans = sum(j - 1 not in cut for j in cut)
        want.append((i, bytes(b for j, b in enumerate(text) if j not in cut), len(text), len(cut), spans))
    got = [(i, bytes(kept), *rest) for i, kept, *rest in by_id(remove_repeated_strings(docs, length=length), "kept_bytes", "n_bytes", "n_removed", "n_spans")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(w[3] for w in want)


def test_null_ids_share_the_first_of_many_blocks(spark):
    ids = spark.createDataFrame([(None,), *((i,) for i in range(100))], "doc_id long")
    found = {r.doc_id: r.block for r in ids.select("doc_id", blocks._range_of(F.col("doc_id"), [50], 0, 99, 4).alias("block")).collect()}
    assert found[None] == found[0] == 0
    assert [found[i] for i in range(100)] == sorted(found[i] for i in range(100)) and found[99] == 7


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def plain_groups(rows):
    sets = []
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (i, _), g in zip(sets, group, strict=True):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, len(s), least.get(g)) for (i, s), g in zip(sets, group, strict=True)), key=str)


def near_copies():
    """A made-up text with many edited copies, chained so that the ends are not similar."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(60):
        if i % 3 == 0:
            words[pick.randrange(80)] = f"v{i}"
        rows.append((i, " ".join(words)))
    return rows


def test_groups_match_plain_comparison(spark, docs):
    assert by_id(near_duplicate_groups(docs), "n_shingles", "component_id") == plain_groups([r[:2] for r in made_up_documents()])
    rows = near_copies()
    assert by_id(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")), "n_shingles", "component_id") == plain_groups(rows)


def test_similar_sets_share_an_index_key():
    pick = np.random.default_rng(3)
    for size in (20, 90, 400):
        for rare in (0, size // 20):
            order = np.arange(1, 3 * size, dtype=np.uint64) * np.uint64(977)
            base = np.sort(pick.choice(order, size, replace=False))
            least = math.ceil(size * 0.9)
            other = np.sort(np.concatenate([pick.choice(base, least, replace=False), pick.choice(np.setdiff1d(order, base), size - least, replace=False)]))
            limit = np.sort(base)[rare] if rare else 0
            keys = [shingle_join.index_keys(s, size, int((s < limit).sum())) for s in (base, other)]
            assert np.intersect1d(*keys).size
    frequent = np.arange(1, 20, dtype=np.uint64) * np.uint64(977)
    for small, large in ((15, 16), (15, 17), (15, 18), (14, 17), (13, 16), (16, 19)):
        own = frequent[:large]
        for part in (own[:small], own[-small:]):
            assert np.intersect1d(shingle_join.index_keys(part, small, 0), shingle_join.index_keys(own, large, 0)).size


def test_filled_in_forms_are_linked_only_where_similar(spark):
    """Made-up forms share most of their words; few pairs are similar, at sizes around each other's limit."""
    pick = random.Random(5)
    rows = []
    for i in range(150):
        words = [f"form{k}" for k in range(pick.choice((60, 70, 75)))]
        for slot in range(0, len(words), 15):
            words[slot] = f"{slot}-{pick.randrange(6)}"
        rows.append((i, " ".join(words)))
    want = plain_groups(rows)
    assert 10 < len({group for *_, group in want}) < 140
    assert by_id(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")), "n_shingles", "component_id") == want


def test_members_of_a_family_do_not_meet_by_what_all_have_in_common(spark):
    forms = [(i, 100, [*range(80), *(1000 + 20 * (i // 2) + k for k in range(20))]) for i in range(40)]  # two of each
    sets = shingle_join.recounted(spark.createDataFrame(forms, "signature long, n_shingles long, tokens array<long>"))
    first_half = shingle_join.prefixes(sets).where("room * 180 >= n * 160")
    assert {r.key for r in first_half.select("key").distinct().collect()}.isdisjoint(range(80))


def test_components_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    found = dict(tuple(r) for r in connected(links).collect())
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def byte_strings(texts, order):
    data, offsets = text_arrays.text_bytes(pa.array(texts))
    return ppm.strings(data, offsets, text_arrays.words(data, offsets, True), order)[0]


def byte_pairs(codes):
    return np.bincount((codes & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16).reshape(256, 256)


def test_byte_probabilities_match_plain_partial_matching():
    texts, order = ["Abra  cadabra", "", "the theory\tof the thing", "a thick ether"], 4
    follow = {}
    for text in texts:
        stream = b"\n" * order + b"".join(w + b" " for w in text.lower().encode().split()) + b"\n"
        for i in range(order, len(stream)):
            for k in range(order + 1):
                seen = follow.setdefault(stream[i - k : i], {})
                seen[stream[i]] = seen.get(stream[i], 0) + 1

    def share(byte, context, excluded=frozenset()):
        seen = {b: n for b, n in follow.get(context, {}).items() if b not in excluded}
        shorter = lambda out: share(byte, context[1:], out) if context else 1 / (256 - len(out))
        if not seen:
            return shorter(excluded)
        total = sum(seen.values())
        return (seen[byte] - 0.5) / total if byte in seen else 0.5 * len(seen) / total * shorter(excluded | set(seen))

    codes = byte_strings(texts, order)
    asked = byte_strings(["the cab", "zebra ether", "éa"], order)
    every, at = np.unique(np.append(codes, asked), return_inverse=True)
    counts = np.bincount(at[: codes.size], minlength=every.size)
    got = ppm.log_probabilities(every, counts, order, byte_pairs(codes))
    want = [math.log10(share(int(c) & 255, (int(c) >> 8).to_bytes(order, "big"))) for c in every]
    assert got == pytest.approx(want)


def test_context_probabilities_sum_to_one():
    codes = byte_strings(["abra cadabra", "the theory of the thing"], 3)
    seen, counts = np.unique(codes, return_counts=True)
    contexts = np.append(np.unique(seen >> np.uint64(8)), np.uint64(0x7A7A7A))
    every = np.unique((contexts[:, None] << np.uint64(8)) | np.arange(256, dtype=np.uint64))
    total = np.zeros(every.size)
    total[np.searchsorted(every, seen)] = counts
    shares = 10 ** ppm.log_probabilities(every, total, 3, byte_pairs(codes))
    assert np.allclose(np.bincount(np.unique(every >> np.uint64(8), return_inverse=True)[1], shares), 1)


def test_base_score_and_counts(docs):
    rows = [(r[0], (r[1] or "").encode().lower().split() + [b"\n"]) for r in made_up_documents()]
    counts = {}
    for i, words in rows:
        for w in words if i is not None and i % 3 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    for i, words in rows:
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words))
        assert got[i].score < 0


def test_fingerprints(docs):
    def plain(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    texts = docs.select("text", fingerprint("text").alias("own"))
    pairs = texts.crossJoin(texts.where("text is null or length(text) > 150").limit(12).toDF("other", "others"))
    for r in pairs.select("*", likeness("own", "others").alias("near")).collect():
        x, y = plain(r.text), plain(r.other)
        # Exact as long as the sketch holds both sets whole.
        assert r.near == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=1e-9 if len(x | y) <= fingerprints.K else 0.12)
        assert (r.own == r.others) == (x == y)
    a, b = (np.sort(np.random.default_rng(1).choice(2**40, 4000, replace=False).astype(np.uint64))[s] for s in (slice(0, None, 2), slice(0, None, 4)))
    small = [x[:128] for x in (a, b)]
    assert fingerprints.resemblance(*small) == pytest.approx(0.5, abs=0.15)
    assert fingerprints.containment(small[1], small[0]) > 0.8
    assert (fingerprints.decode(fingerprints.encode(a)) == a).all()


def test_many_blocks_give_the_same_as_one(docs, monkeypatch):
    def results():
        return [by_id(remove_repeated_passages(docs, window=6), "text", "n_removed"),
                by_id(remove_repeated_strings(docs, length=40), "kept_bytes", "n_removed", "n_spans"),
                by_id(near_duplicate_groups(docs), "n_shingles", "component_id"),
                by_id(score_texts(docs, F.col("doc_id") % 3 != 0).select("*", F.round("score", 3).alias("rounded")), "n_known", "train_tokens", "rounded")]

    want = results()
    n_bytes = sum(len((r[1] or "").encode()) for r in made_up_documents())
    monkeypatch.setattr(blocks, "BLOCK_BYTES", n_bytes / 300)
    assert blocks.id_blocks(docs, "doc_id", "text").partitions == 600
    assert results() == want


def test_bundling_many_letters_takes_bounded_memory():
    # Half a million random Chinese characters, made up for this test.
    text = "".join(map(chr, np.random.default_rng(3).integers(0x4E00, 0x9FA5, 500_000)))
    bundles(["warm up"])
    tracemalloc.start()
    sums = bundles([text, "short"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums.any(axis=1).all() and peak < 500e6


def test_languages(spark):
    # Two invented languages with letters of their own.
    pick = random.Random(2)
    say = lambda letters: " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(12))
    rows = [(i, say("abcde" if i % 2 else "uvwxa"), "one" if i % 2 else "two") for i in range(80)] + [(90, None, "one"), (91, "12 !", "two"), (92, "", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 < 2).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:80])
    assert [(got[i].lang_pred, got[i].score) for i in (90, 91, 92)] == [("und", 0.0)] * 3


def test_toxicity(spark):
    # Invented texts; "grumblewort" is a made-up insult that only the labels reveal.
    rows = [(i, f"The weather of day {i} was fine and {'you are a grumblewort' if i % 4 == 0 else 'you are a neighbour'}.") for i in range(80)]
    rows += [(100, None), (101, ""), (102, "He is not an idiot."), (103, "You are an idiot and a moron, you loser!"), (104, "They planted a tree.")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(100, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels, F.lit(True)).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(80))
    assert got[103].predicted == 1 and not any(got[i].predicted for i in (100, 101, 104))
    assert got[102].score < got[103].score


def test_clauses_are_read_from_their_start():
    # Invented text without punctuation.
    lexicon = toxicity.Lexicon({})
    filler = "some plain words " * 40
    assert lexicon.weight(f"Fine. Anna said {filler} idiot") == lexicon.weight("idiot") / 2
    assert lexicon.weight(f"Anna said so. {filler} idiot") == lexicon.weight("idiot")


def test_page_text(spark):
    body = "<article><h1>A &amp; b</h1><p>One  two<br>three four five six.</p><div class='comments'>nice one</div><p>Seven eight nine ten.</article>"
    page = f"<html><head><title>T</title><script>var a='</p>'</script></head><nav><ul><li>Home</li></ul></nav><div class=ad>Buy this now</div>{body}<footer>(c)</footer></html>"
    pages = [(i, page) for i in range(5)] + [(5, None), (6, ""), (7, "<nav>Menu only</nav>"), (8, "plain words")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    want = "A & b\nOne two three four five six.\nSeven eight nine ten."
    assert got[0] == (want, len(want))
    assert [got[i][0] for i in (5, 6, 7, 8)] == ["", "", "", "plain words"]


def test_asides_do_not_split_an_article():
    weights = page_text.PRIOR | {"word": 3.0, "aside word": -3.0}
    advert, comments = (f"<div class='{name}'><p>{'buy this now ' * 40}</p></div>" for name in ("ad", "comments"))
    page = f"<article><h1>A heading of some words</h1>{advert}<p>{'The body. ' * 30}</p>{comments}<p>The last words.</p></article>"
    assert page_text.main_text(page, weights).split("\n") == ["A heading of some words", ("The body. " * 30).strip(), "The last words."]


def test_pictures_and_empty_cells_stay_part_of_an_article():
    weights = page_text.PRIOR | {"word": 3.0, "aside word": -3.0, "div": -5.0, "td": -5.0, "tr": -5.0}
    gallery, table = "<div><img src=x></div>" * 10, f"<table>{'<tr><td></td></tr>' * 100}</table>"
    for between in (gallery, table):
        page = f"<body><article><h1>A short heading</h1>{between}<p>{'The body. ' * 30}</p>{between}<p>Last words.</p></article></body>"
        assert page_text.main_text(page, weights).split("\n") == ["A short heading", ("The body. " * 30).strip(), "Last words."]


def test_names_do_not_remove_headings_or_the_whole_page():
    section = "<h2 id='related-work'>Related work</h2><p id=search>One two three.</p><h2><span id='Comments'>Comments</span></h2><p>Four five six.</p>"
    want = "Related work\nOne two three.\nComments\nFour five six."
    assert page_text.main_text(f"<article>{section}</article>", page_text.PRIOR) == want
    menu, comments = "<ul class='menu'><li>Home</li></ul>", f"<div class='comments'>{'nice one ' * 20}</div>"
    assert page_text.main_text(f"<body><div class='layout-with-sidebar'><div class='widget'>{menu}{section}</div></div></body>", page_text.PRIOR) == want
    assert page_text.main_text(f"<body>{menu}<div>{section}</div>{comments}</body>", page_text.PRIOR) == want


def test_benchmark_matches(spark):
    item = "Which river crosses the old made up town of Verra near the mill? The Orlo crosses it."
    rows = [(1, f"{'filler words here ' * 90}{item} {'more text ' * 40}"), (2, "The river crosses the town."), (3, None), (4, ""), (5, item.upper()), (6, item.replace("The Orlo crosses it", "It is the Tessen"))]
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    got = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (5, 7)]
    assert not benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench.limit(0)).count()


@pytest.mark.parametrize("block", [1, 3, 64])
def test_index_search_equals_a_full_search(monkeypatch, block):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK", block)
    rng = np.random.default_rng(block)

    def words(n):  # made-up words, the first ones frequent
        return [f"w{int(x)}" for x in np.minimum(rng.zipf(1.3, n), 300)]

    items = [(i, " ".join(words(int(rng.integers(1, 25))))) for i in range(120)]
    texts = ["", "w1"] + [" ".join(words(30) + (items[i][1].split()[: int(rng.integers(1, 25))] if i % 3 else []) + words(40)) for i in range(100)]
    index = decontaminate.build_index(items)
    data, offsets = text_arrays.text_bytes(pa.array(texts))
    w = text_arrays.words(data, offsets, fold=True)
    want = {}
    for row in range(len(texts)):
        own = w.key[w.row == row]
        for start in range(-index.stride, own.size, index.stride):
            passage = own[max(start, 0) : start + 2 * index.stride]
            for i, item in enumerate(index.items):
                score = item.shares[np.isin(item.terms, passage)].sum()
                if score >= decontaminate.THRESHOLD:
                    want[row, i] = max(score, want.get((row, i), 0))
    got = {(row, i): score for row, i, score in decontaminate.search(index, w, len(texts))}
    assert len(want) > 100 and got == pytest.approx(want)


def test_mixing(spark):
    shares = [0.9, 0.08, 0.02]
    exponent = temperature_exponent(shares, target=0.8, passes=100)
    assert entropy(weights_for(shares, exponent)) == pytest.approx(0.8 * math.log(3))
    limited = weights_for(shares, temperature_exponent(shares, target=0.8, passes=4))
    assert max(w / s for w, s in zip(limited, shares, strict=True)) == pytest.approx(4)
    rows = [(i, "a b c d", "big" if i % 10 else ("small" if i % 20 else None)) for i in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), target=0.8)
    total = mixed.agg(F.sum("n_tokens")).first()[0]
    for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("source_weight").alias("w"), F.countDistinct("doc_id").alias("d")).collect():
        assert r.n / total == pytest.approx(r.w, abs=0.003)
        assert r.source == "big" or r.d == 100


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for frame in (
        remove_repeated_passages(none), remove_repeated_strings(none), near_duplicate_groups(none), score_texts(none, F.lit(True)),
        none.select(fingerprint("text")), identify_languages(none, F.lit(True)), score_toxicity(none, labels, F.lit(True)), mix_sources(none),
    ):
        assert frame.count() == 0
