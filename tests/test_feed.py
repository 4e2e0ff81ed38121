"""Reply classification, entry rules and ingest winners."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from minutebars.plans.common import table

T = dt.datetime
ENTRY = {"1. open": "1.5000", "2. high": "2.0000", "3. low": "1.0000", "4. close": "1.2000", "5. volume": "100"}
SCHEMA = ("reply_id long, stock_symbol string, requested_at timestamp, outputsize string, "
          "http_status int, payload string")


def body(series) -> str:
    return json.dumps({"Meta Data": {"symbol": "X"}, "Time Series (1min)": series})


def strict_status(payload):
    if payload is None:
        return "no_body", None

    def reject(_):
        raise ValueError

    try:
        doc = json.loads(payload, parse_constant=reject)
    except ValueError:
        return "not_json", None
    series = doc.get("Time Series (1min)") if isinstance(doc, dict) else None
    if not isinstance(series, dict):
        return "no_series", None
    return ("empty_series" if not series else "ok"), len(series)


def test_valid_time_text_rule_matches_python(spark):
    texts = ["2024-03-05 09:31:00", "2024-03-05T09:31", "2024-02-29 10:00", "2023-02-29 10:00", "24-03-05 09:31",
             "2024-03-05 24:00:00", "2024-03-05 23:59:60", "0000-00-00 00:00:00", "n/a", "", "2024-03-05 9:31"]
    from minutebars.functions import parse_minute

    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_minute("t")).collect()]
    layout = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$")
    for text, value in zip(texts, got):
        want = None
        if layout.match(text):
            for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
                try:
                    want = dt.datetime.strptime(text.replace("T", " "), fmt)
                    break
                except ValueError:
                    pass
        assert value == want, text
