"""Plain-Python versions of work SQL cannot state: XML parsing,
JSON decoding and the forecaster's arithmetic, one item at a time."""

from __future__ import annotations

import json
import math
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timezone

import numpy as np
import pandas as pd

from fleetcast.functions.channels import CHANNELS

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_time(text):
    if not isinstance(text, str):
        return None
    try:
        t = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(timezone.utc).replace(tzinfo=None)


def xml_document(content):
    """(records or None when malformed); each record is (TimeStamp, TagName, TagValue)."""
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return None
    out = []
    for rec in root:
        if rec.tag != "Reading":
            continue
        vals = []
        for f in ("TimeStamp", "TagName", "TagValue"):
            e = rec.find(f)
            vals.append(None if e is None else (e.text or "").strip())
        out.append(tuple(vals))
    return out


def message(key, value):
    """(device_id, payload dict, ts, reason) of one topic message."""
    device = int(key) if isinstance(key, str) and re.fullmatch(r"[+-]?[0-9]+", key) else None
    if device is not None and not (-(2**63) <= device < 2**63):
        device = None
    obj = None
    if isinstance(value, str):
        try:
            obj = json.loads(value)
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        obj = None
    ts = parse_time(obj.get("TimeStamp")) if obj is not None else None
    reason = "no key" if device is None else "bad json" if obj is None else "bad time" if ts is None else None
    return device, obj, ts, reason


def payload_total(obj, channels=CHANNELS):
    total = 0.0
    for c in channels:
        v = obj.get(c)
        if v is None or (isinstance(v, float) and math.isnan(v)):
            continue
        total += float(v)
    return total


def rnn_outputs(row, xs):
    """Outputs of a checkpoint row's network after each value of ``xs`` (zero start)."""
    w_in, b, w_out = row["w_in"], row["b"], row["w_out"]
    w_rec = [list(r) for r in row["w_rec"]]
    h = len(w_in)
    s = [0.0] * h
    out = []
    for x in xs:
        s = [max(0.0, x * w_in[j] + sum(s[i] * w_rec[i][j] for i in range(h)) + b[j]) for j in range(h)]
        out.append(sum(s[j] * w_out[j] for j in range(h)) + row["b_out"])
    return out


def monitor_replay(messages: pd.DataFrame, length: int, row=None, channels=CHANNELS):
    """Replay the topic in offset order per robot: seq, total, window, forecast, alert."""
    rows = []
    for r in messages.itertuples(index=False):
        device, obj, ts, reason = message(r.key, r.value)
        if reason is None:
            rows.append((device, r.partition, r.offset, ts, payload_total(obj, channels)))
    df = pd.DataFrame(rows, columns=["device_id", "partition", "offset", "ts", "total"])
    out = []
    for device, g in df.sort_values("offset").groupby("device_id"):
        totals = list(g["total"])
        for k, r in enumerate(g.itertuples(index=False)):
            seq = k + 1
            window = totals[seq - length : seq] if seq >= length else None
            fc = rnn_outputs(row, window)[-1] if (row is not None and window is not None) else None
            alert = fc is not None and (math.isnan(fc) or fc < -200 or fc > 450)
            out.append(dict(device_id=device, partition=r.partition, offset=r.offset, ts=r.ts, seq=seq,
                            total=r.total, window=window, forecast=fc, alert=alert))
    return pd.DataFrame(out)


def stack(arrays):
    return np.array([list(a) for a in arrays], dtype=np.float64)
