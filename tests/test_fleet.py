"""Fleet and feed health queries against brute-force computations in pandas."""

from __future__ import annotations

import json
from datetime import datetime

import pandas as pd

from curbside.plans import archive_report


def _event_time(text):
    if not isinstance(text, str) or len(text) != 19:
        return None
    try:
        return datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None


def test_drone_last_seen(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/message_archive.parquet")
    pdf = pdf[pdf.drone_id.notna() & (pdf.drone_id != -1)].copy()
    pdf["ts"] = [_event_time(t) for t in pdf.timestamp]
    pdf = pdf[pdf.ts.notna()]
    got = {r.drone_id: r for r in archive_report.drone_last_seen(spark, odd_dir).collect()}
    assert set(got) == set(int(d) for d in pdf.drone_id.unique())
    for drone, group in pdf.groupby("drone_id"):
        row = got[int(drone)]
        latest = group[group.ts == group.ts.max()]
        assert row.last_seen == group.ts.max()
        assert row.n_messages == len(group)
        code = group.violation_code
        assert row.n_violations == int((code.notna() & ~code.isin([-1, 100])).sum())
        batteries = latest.battery.dropna()
        if len(batteries):
            assert row.battery == batteries.min()


def _readable(obj) -> bool:
    """The archive's lenient reading: numeric fields hold numbers (or null)."""
    for name in ("battery", "altitude", "temperature", "speed", "lat", "long"):
        v = obj.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False
    for name in ("drone_id", "alert", "violation_code"):
        v = obj.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
            return False
    return True
