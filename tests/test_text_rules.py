"""Tokenizing, bigrams, hashing and label parsing on hand-checked rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from intentional.functions.labels import parse_label
from intentional.functions.text import FeatureSettings, add_features, add_ngrams, add_tokens, sparse_terms
from intentional.operators import prepare

TEXT_CASES = [
    ("Book A Room", ["book", "a", "room"], ["book a", "a room"], {63535: 1, 227797: 1}),
    ("go go go", ["go", "go", "go"], ["go go", "go go"], {71923: 2}),
    ("Hi, Bob!", ["hi,", "bob!"], ["hi, bob!"], {84385: 1}),
    ("ÉTÉ Straße", ["été", "straße"], ["été straße"], {134114: 1}),
    ("a  b", ["a", "", "b"], ["a ", " b"], {97412: 1, 192118: 1}),
    ("a\r\nb", ["a", "", "b"], ["a ", " b"], {97412: 1, 192118: 1}),
    (" a b", ["", "a", "b"], [" a", "a b"], {124361: 1, 129160: 1}),
    ("a b  ", ["a", "b"], ["a b"], {129160: 1}),
    ("a\tb\nc", ["a", "b", "c"], ["a b", "b c"], {129160: 1, 156514: 1}),
    ("hello", ["hello"], [], {}),
    ("", [""], [], {}),
    ("   ", [], [], {}),
]


def test_tokens_bigrams_and_buckets(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TEXT_CASES)], "id int, message string")
    out = add_features(add_ngrams(add_tokens(df, "message", "tok"), "tok", "bi"), "message")
    got = {r["id"]: r for r in out.select("id", "tok", "bi", sparse_terms("features").alias("f")).collect()}
    for i, (_, tokens, bigrams, buckets) in enumerate(TEXT_CASES):
        assert got[i]["tok"] == tokens
        assert got[i]["bi"] == bigrams
        assert {f["bucket"]: f["x"] for f in got[i]["f"]} == buckets


def test_unicode_lower_casing(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İz",)], "message string")
    tok = add_tokens(df, "message", "tok").first()["tok"]
    assert tok == ["οδος", "i̇z"]
    assert tok[0][-1] == "ς"


def test_stop_words_are_whole_tokens_ignoring_case(spark):
    df = spark.createDataFrame([("What is on my schedule  the,",)], "message string")
    tok = add_tokens(df, "message", "tok", remove_stop_words=True).first()["tok"]
    assert tok == ["schedule", "", "the,"]


def test_label_parse(spark):
    texts = ["1", " 2 ", "x", "NaN", "1.5", None, "2e0", "3.0", "", "two", "-1", "7", "\t4\n", "+5", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "label string")
    got = [r[0] for r in df.select(parse_label(F.col("label"))).collect()]
    want = [1.0, 2.0, None, "nan", 1.5, None, 2.0, 3.0, None, None, -1.0, 7.0, 4.0, 5.0, 0.5]
    for g, w in zip(got, want):
        if w == "nan":
            assert g is not None and math.isnan(g)
        else:
            assert g == w


def test_prepare_keeps_only_whole_labels(spark):
    # Made-up rows: every kind of bad label next to good ones.
    rows = [
        (1, 10, "a b", "1", "en", "2026-01-01 00:00:00"),
        (2, 10, "a b", " 2 ", "en", "2026-01-01 00:00:00"),
        (3, 10, "a b", "1.5", "en", "2026-01-01 00:00:00"),
        (4, 10, "a b", "NaN", "en", "2026-01-01 00:00:00"),
        (5, 10, "a b", "-1", "en", "2026-01-01 00:00:00"),
        (6, 10, None, "1", "en", "2026-01-01 00:00:00"),
        (7, 10, "a b", "1", None, "2026-01-01 00:00:00"),
        (8, 10, "", "7", "en", "2026-01-01 00:00:00"),
        (9, 10, "a b", "x", "en", "2026-01-01 00:00:00"),
        (10, 10, "a b", "-0", "en", "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "utterance_id long, workspace_id long, message string, label string, "
                                     "locale string, created_at string").withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz"))
    got = sorted((r[0], r[1]) for r in prepare.prepare_corpus(df).select("utterance_id", "label").collect())
    assert got == [(1, 1.0), (2, 2.0), (8, 7.0), (10, 0.0)]
    incomplete = prepare.drop_incomplete_rows(prepare.cast_labels(df))
    assert sorted(r[0] for r in incomplete.select("utterance_id").collect()) == [1, 2, 3, 5, 8, 10]


def test_bucket_settings_roundtrip():
    s = FeatureSettings(num_features=64, remove_stop_words=True)
    import json

    assert FeatureSettings.from_dict(json.loads(s.to_json())) == s
