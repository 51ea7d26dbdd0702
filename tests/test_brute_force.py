"""Queries without an SQL statement, checked against plain-Python versions
computed from the same table files."""

import csv
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StopWordsRemover

from tidewater.plans import classifier, landing, messages

FOLDERS = ["sf0.01", "odd"]


def _table(data_root, folder, name):
    return pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _lines(data_root, folder):
    out = []
    for r in _table(data_root, folder, "category_lines"):
        v = _text(r["msg_value"])
        if v is not None:
            out.extend(v.split("\n"))
    return out


def _csv_rows(lines):
    rows = []
    for line in lines:
        if line == "" or line == "category,value":
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
        fields = (fields + [None, None])[:2]
        rows.append(tuple(f if f not in ("", None) else None for f in fields))
    return rows


def _decimal(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


def _truncated(text):
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(" \t\n\x0b\f\r"))
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_annotate_messages(spark, data_root, folder):
    got = {(r.partition, r.offset): (r.message, r.annotated)
           for r in messages.annotate_messages(spark, f"{data_root}/{folder}").collect()}
    want = {}
    for r in _table(data_root, folder, "plain_messages"):
        m = _text(r["msg_value"])
        a = None if m is None else f"Processed: {m} (length: {len(m.encode('utf-16-le')) // 2})"
        want[(r["partition"], r["offset"])] = (m, a)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_landed_rows_and_thresholds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = _csv_rows(_lines(data_root, folder))
    assert Counter(map(tuple, landing.landed_csv_rows(spark, tables).collect())) == Counter(rows)
    want_rows = Counter((c, v, _decimal(v)) for c, v in rows if (_decimal(v) or 0) > 100)
    assert Counter(map(tuple, landing.threshold_rows(spark, tables).collect())) == want_rows
    want_trunc = Counter(c for c, v in rows if (_truncated(v) or 0) > 100)
    got_trunc = {r.category: r["count"] for r in landing.threshold_counts_truncating(spark, tables).collect()}
    assert got_trunc == dict(want_trunc)


def _java_tokens(text):
    parts = re.split(r"[ \t\n\x0b\f\r]", (text or "").lower())
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and (text or "") != "":
        return []
    return parts


@pytest.mark.parametrize("folder", FOLDERS)
def test_classifier_tokens_stop_words_and_counts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    texts = {r["id"]: r["text"] for r in _table(data_root, folder, "labelled_texts")}
    tokens = {r.id: r.tokens for r in classifier.classifier_tokens(spark, tables).collect()}
    assert tokens == {i: _java_tokens(t) for i, t in texts.items()}
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    filtered = {r.id: r.filtered for r in classifier.classifier_filtered_tokens(spark, tables).collect()}
    assert filtered == {i: [w for w in toks if w.lower() not in stop] for i, toks in tokens.items()}
    per_id = Counter()
    for r in classifier.classifier_term_counts(spark, tables).collect():
        assert 0 <= r.bucket < 1000 and r.term_count >= 1
        per_id[r.id] += r.term_count
    assert per_id == Counter({i: len(f) for i, f in filtered.items() if f})
