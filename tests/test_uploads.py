"""CSV upload parsing against a plain-Python parser, and the accept/quarantine split."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from intentional.plans import ingest, upload_jobs
from intentional.sources.csv_uploads import csv_records


def at_line_end(body: str, i: int) -> bool:
    return body[i] == "\n" or body[i : i + 2] == "\r\n"


def parse_body(body: str) -> list[list[str | None]]:
    """Records of one CSV text: line feeds end records outside quotes, empty lines are skipped,
    a field opening with a quote runs to its closing quote (backslash escapes the next
    character), and empty or "" fields are null."""
    records, i, n = [], 0, len(body)
    while i < n:
        start, fields = i, []
        while True:
            if i < n and body[i] == '"':
                i += 1
                buf = []
                while i < n and body[i] != '"':
                    if body[i] == "\\" and i + 1 < n:
                        buf.append(body[i + 1])
                        i += 2
                    else:
                        buf.append(body[i])
                        i += 1
                i += 1
                while i < n and body[i] != "," and not at_line_end(body, i):
                    buf.append(body[i])
                    i += 1
                fields.append("".join(buf) or None)
            else:
                j = i
                while i < n and body[i] != "," and not at_line_end(body, i):
                    i += 1
                fields.append(body[j:i] or None)
            if i < n and body[i] == ",":
                i += 1
                continue
            break
        empty = i == start
        i += 2 if body[i : i + 2] == "\r\n" else 1
        if not empty:
            records.append(fields)
    return records


def brute_force_records(uploads) -> list[tuple]:
    out = []
    for upload_id, body in uploads:
        recs = parse_body(body)
        if not recs:
            continue
        names = recs[0]
        for k, rec in enumerate(recs[1:], start=1):
            def pick(name):
                if name not in names:
                    return None
                pos = names.index(name)
                return rec[pos] if pos < len(rec) else None
            out.append((upload_id, k, pick("message"), pick("label"), pick("note")))
    return out


# Made-up upload files covering quoting, escapes, line breaks, missing fields and a note column.
MADE_UP = [
    (1, 'message,label\n"a, b",0\n"two\nlines",1\n,2\n"",3\n"say \\"hi\\" now",5\nshort\n\nlast one,4'),
    (2, 'message,label,note\nmove it,2,urgent\n"x,y",3\nz,,n\n'),
    (3, 'message,label\n'),
    (4, ''),
    (6, 'message,label\n"a\\\nb",1\n"a\\xb c",2\n'),
    (7, 'message,label\r\n"two\r\nlines",1\r\nplain,2\r\n'),
    (8, ",".join(f"c{i}" for i in range(40)) + ",message,label\n" + "x," * 40 + "wide,3\n"),
    (5, 'message,label\n"back\\\\slash",1\nextra,1,surplus,fields\n  padded  , 2 \n'),
]


def test_made_up_bodies(spark):
    df = spark.createDataFrame([(u, 100 + u, f"f{u}.csv", None, b) for u, b in MADE_UP],
                               "upload_id long, workspace_id long, file_name string, "
                               "uploaded_at timestamp_ntz, body string")
    got = rows_of(csv_records(df, extra_cols=()).collect())
    want = rows_of(brute_force_records([(u, b) for u, b in MADE_UP]))
    assert got == want
    assert ("a, b", "0") in [(r[2], r[3]) for r in got]
    assert ('say "hi" now', "5") in [(r[2], r[3]) for r in got]
    summary = {r["upload_id"]: r for r in ingest.upload_summary(df).collect()}
    assert summary[3]["n_records"] == 0 and summary[4]["n_records"] == 0
    assert summary[1]["n_records"] == 7
    assert summary[1]["n_accepted"] + summary[1]["n_rejected"] == 7


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_upload_bodies_match_brute_force(spark, scale):
    uploads = duckdb.sql(f"select upload_id, body from '{data_dir(scale)}/csv_uploads.parquet'").fetchall()
    want = rows_of(brute_force_records(uploads))
    got = rows_of(upload_jobs.csv_records(spark, data_dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accepted_and_quarantine_partition_records(spark, scale, scratch_dir):
    recs = upload_jobs.csv_records(spark, data_dir(scale))
    acc = upload_jobs.csv_ingest_uploads(spark, data_dir(scale), out_dir=scratch_dir)
    quar = upload_jobs.csv_quarantine(spark, data_dir(scale))
    keys = lambda df: {(r[0], r[1]) for r in df.select("upload_id", "record_no").collect()}
    assert keys(acc) | keys(quar) == keys(recs)
    assert not keys(acc) & keys(quar)
    assert acc.where(F.col("label") % 1 != 0).count() == 0
    reasons = {r[0] for r in quar.select("reason").distinct().collect()}
    assert reasons <= {"null_message", "bad_label"}
    summary = upload_jobs.csv_upload_summary(spark, data_dir(scale)).collect()
    assert sum(r["n_accepted"] for r in summary) == acc.count()
    assert sum(r["n_rejected"] for r in summary) == quar.count()


def test_plain_csv_files(spark, scratch_dir):
    path = f"{scratch_dir}/f3.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('message,label\n"a, b",0\n"two\nlines",1\n,2\n"",3\n"say \\"hi\\" now",5\nshort\n')
    rows = ingest.read_labelled_csv(spark, path).collect()
    assert [(r["message"], r["label"]) for r in rows] == [
        ("a, b", 0), ("two\nlines", 1), (None, 2), (None, 3), ('say "hi" now', 5), ("short", None)]


def test_rejection_reasons(spark):
    # Made-up upload: every kind of rejected record next to accepted ones.
    body = 'message,label\nok,1\n,x\n,2\nbad,1.5\nneg,-1\nnan,NaN\npadded, 3 \nnolabel\nsci,2e0\n'
    df = spark.createDataFrame([(1, 5, "u.csv", None, body)],
                               "upload_id long, workspace_id long, file_name string, "
                               "uploaded_at timestamp_ntz, body string")
    v = ingest.validated_records(df)
    got = {r["record_no"]: (r["reason"], r["label_value"]) for r in v.collect()}
    assert got[1] == (None, 1.0)
    assert got[2][0] == "null_message" and got[3][0] == "null_message"
    assert [got[i][0] for i in (4, 5, 6, 8)] == ["bad_label"] * 4
    assert got[7] == (None, 3.0) and got[9] == (None, 2.0)
    acc = ingest.accepted(v).select("record_no", "label").collect()
    assert sorted(tuple(r) for r in acc) == [(1, 1.0), (7, 3.0), (9, 2.0)]
