"""Landed CSV lines: the Spark parser against a plain-Python line-by-line parser."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from betsentry import jobs
from betsentry.sources.event_log import AMOUNT_COLUMNS, EVENT_COLUMNS
from tests.compare import assert_same_rows
from tests.conftest import data_root

INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def split(text: str, lenient: bool):
    """Fields of one line, or None when a quoted field is malformed (strict mode)."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if not closed:
                if lenient:
                    fields.append("".join(buf))
                    return fields
                return None
            if j < n and text[j] != ",":
                return None
            fields.append("".join(buf))
            if j == n:
                return fields
            i = j + 1
        else:
            k = text.find(",", i)
            if k == -1:
                fields.append(text[i:])
                return fields
            fields.append(text[i:k])
            i = k + 1


def _int(t):
    if t is None or not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def _cents(t):
    if t is None or not DEC_RE.fullmatch(t):
        return None
    return float(Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def typed(fields):
    fields = [f if f != "" else None for f in fields] + [None] * 14
    out = []
    for i, name in enumerate(EVENT_COLUMNS):
        v = fields[i]
        if name == "date_transaction_id":
            out.append(_int(v))
        elif name in AMOUNT_COLUMNS:
            out.append(_cents(v))
        else:
            out.append(v)
    return out


def classify(text: str):
    if text == "":
        return "blank", None
    lenient = split(text, True)
    if lenient and lenient[0] == "customer_id":
        return "header", None
    strict = split(text, False)
    if strict is None:
        return "bad_quote", None
    if len(strict) != 14:
        return "field_count", None
    vals = [f if f != "" else None for f in strict]
    for i, name in enumerate(EVENT_COLUMNS):
        v = vals[i]
        if v is None:
            continue
        if name == "date_transaction_id" and _int(v) is None:
            return "bad_number", None
        if name in AMOUNT_COLUMNS and _cents(v) is None:
            return "bad_number", None
    return None, typed(strict)


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def lines_frame(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_root(), folder, "landed_lines.parquet"))
    df["landed_at"] = pd.to_datetime(df["landed_at"], utc=True).dt.tz_localize(None)
    return df


def first_only(df: pd.DataFrame) -> pd.DataFrame:
    first = df.groupby("src_file")["landed_at"].transform("min")
    return df[df["landed_at"] == first]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_line_parser(spark, folder):
    df = first_only(lines_frame(folder))
    expected = []
    for r in df.itertuples():
        reason, row = classify(strip_cr(r.line))
        if reason is None:
            expected.append((*row, r.src_file, r.line_no, r.landed_at.to_pydatetime()))
    got = jobs.ingest_landed_files(spark, os.path.join(data_root(), folder)).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_line_parser(spark, folder):
    df = first_only(lines_frame(folder))
    expected = []
    for r in df.itertuples():
        text = strip_cr(r.line)
        reason, _ = classify(text)
        if reason not in (None, "blank"):
            expected.append((r.src_file, r.line_no, r.landed_at.to_pydatetime(), text, reason))
    got = jobs.quarantine_landed_lines(spark, os.path.join(data_root(), folder)).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_permissive_scan_matches_line_parser(spark, folder):
    df = lines_frame(folder)
    expected = []
    for r in df.itertuples():
        text = strip_cr(r.line)
        if text != "":
            expected.append(tuple(typed(split(text, True))))
    got = jobs.scan_landed_csv_permissive(spark, os.path.join(data_root(), folder)).collect()
    assert_same_rows(got, expected)


def test_audit_counts_add_up(spark, sf001):
    audit = jobs.landed_file_audit(spark, sf001).collect()
    df = lines_frame("sf0.01")
    assert len(audit) == df.groupby(["src_file", "landed_at"]).ngroups
    for r in audit:
        assert r.lines == r.blank_lines + r.accepted_lines + r.rejected_lines
    redeliveries = sum(1 for r in audit if r.is_redelivery)
    assert redeliveries == df.groupby(["src_file", "landed_at"]).ngroups - df["src_file"].nunique()
