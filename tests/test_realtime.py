"""Realtime jobs against a brute-force Python model of the same definitions.

The brute-force model decodes payloads with a small wire-format walker written here, not the
library's protobuf runtime, and computes drift and window statistics with plain loops.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from transitscore.plans import realtime as rt


def _varint(b: bytes, i: int):
    out = shift = 0
    while True:
        if i >= len(b):
            raise ValueError("truncated varint")
        c = b[i]
        i += 1
        out |= (c & 0x7F) << shift
        shift += 7
        if c < 0x80:
            return out, i


def _fields(b: bytes):
    i, out = 0, []
    while i < len(b):
        key, i = _varint(b, i)
        num, wire = key >> 3, key & 7
        if wire == 0:
            v, i = _varint(b, i)
        elif wire == 2:
            n, i = _varint(b, i)
            if i + n > len(b):
                raise ValueError("truncated field")
            v, i = b[i:i + n], i + n
        elif wire == 1:
            v, i = b[i:i + 8], i + 8
        elif wire == 5:
            v, i = b[i:i + 4], i + 4
        else:
            raise ValueError("bad wire type")
        if i > len(b):
            raise ValueError("truncated")
        out.append((num, v))
    return out


def _first(fields, num, default=None):
    for n, v in fields:
        if n == num:
            return v
    return default


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def brute_decode(records):
    rows, corrupt = [], []
    for partition, offset, value in records:
        try:
            if value is None:
                raise ValueError("null")
            msg = _fields(value)
            header = _fields(_first(msg, 1, b""))
            stamp = _first(header, 3, 0)
            entities = [_fields(v) for n, v in msg if n == 2]
            parsed = []
            for e_idx, ent in enumerate(entities):
                tu = _first(ent, 3)
                if tu is None:
                    continue
                tu = _fields(tu)
                trip = _fields(_first(tu, 1, b""))
                trip_id = _first(trip, 1, b"").decode()
                route_id = _first(trip, 5, b"").decode()
                updates = [_fields(v) for n, v in tu if n == 2]
                for u_idx, upd in enumerate(updates):
                    stop_id = _first(upd, 4, b"").decode()
                    arrival = _first(upd, 2)
                    if not trip_id or not route_id or not stop_id or arrival is None:
                        continue
                    t = _first(_fields(arrival), 2)
                    parsed.append(
                        (partition, offset, e_idx, u_idx, trip_id, route_id, stop_id,
                         0 if t is None else _signed64(t), stamp)
                    )
            rows.extend(parsed)
        except (ValueError, UnicodeDecodeError):
            corrupt.append((partition, offset))
    return rows, corrupt


def brute_drift(rows):
    last, out = {}, []
    for r in sorted(rows, key=lambda r: r[:4]):
        key = (r[4], r[6])
        if key in last:
            out.append((*r[:4], r[4], r[5], r[6], r[8], r[7], last[key], r[7] - last[key]))
        last[key] = r[7]
    return out


def brute_stats(drifts, key_fn, with_stops=False):
    groups = defaultdict(list)
    for d in drifts:
        groups[key_fn(d)].append(d)
    out = {}
    for k, ds in groups.items():
        xs = [abs(d[10]) for d in ds]
        mean = sum(xs) / len(xs)
        sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs))
        stats = [round(mean, 3), round(sd, 3), len(xs), len({d[4] for d in ds})]
        if with_stops:
            stats.append(len({d[6] for d in ds}))
        out[k] = tuple(stats)
    return out


def _records(data_dir):
    t = pq.read_table(os.path.join(data_dir, "feed_messages.parquet"))
    return list(zip(*(t.column(c).to_pylist() for c in ("partition", "offset", "value"))))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from comparison import data_root
    return os.path.join(data_root(), request.param)


def test_decode_drift_and_quarantine(spark, folder):
    rows, corrupt = brute_decode(_records(folder))
    got = [tuple(r) for r in rt.trip_update_decode(spark, folder).collect()]
    assert sorted(got) == sorted(rows)
    got_q = [(r["partition"], r["offset"]) for r in rt.corrupt_messages(spark, folder).collect()]
    assert sorted(got_q) == sorted(corrupt)
    drift = brute_drift(rows)
    got_d = [tuple(r) for r in rt.prediction_drift(spark, folder).collect()]
    assert sorted(got_d) == sorted(drift)
    assert len(drift) > 0


def _window_key(start_seconds):
    return dt.datetime.fromtimestamp(start_seconds, dt.timezone.utc).replace(tzinfo=None)


def test_window_statistics(spark, folder):
    rows, _ = brute_decode(_records(folder))
    drift = brute_drift(rows)
    win = lambda d: d[7] - d[7] % 120
    want_stop = brute_stats(drift, lambda d: (d[5], d[6], _window_key(win(d))))
    want_route = brute_stats(drift, lambda d: (d[5], _window_key(win(d))), with_stops=True)
    want_summary = brute_stats(drift, lambda d: (d[5], d[6]))

    def stats(r, n):
        v = list(r)[-n:]
        return tuple([round(v[0], 3), round(v[1], 3), *v[2:]])

    got_stop = {
        (r.route_id, r.stop_id, r.window_start.replace(tzinfo=None)): stats(r, 4)
        for r in rt.stop_reliability_windows(spark, folder).collect()
    }
    assert got_stop == want_stop
    for r in rt.stop_reliability_windows(spark, folder).limit(20).collect():
        assert (r.window_end - r.window_start).total_seconds() == 120
    got_route = {
        (r.route_id, r.window_start.replace(tzinfo=None)): stats(r, 5)
        for r in rt.route_reliability_windows(spark, folder).collect()
    }
    assert got_route == want_route
    got_summary = {
        (r.route_id, r.stop_id): stats(r, 4) for r in rt.route_drift_summary(spark, folder).collect()
    }
    assert got_summary == want_summary


def test_latest_window_risk_and_timeline(spark, folder):
    windows = rt.route_reliability_windows(spark, folder).collect()
    latest = {}
    for w in windows:
        if w.route_id not in latest or w.window_end > latest[w.route_id].window_end:
            latest[w.route_id] = w
    got = {r.route_id: r for r in rt.latest_route_window(spark, folder).collect()}
    assert {k: tuple(v) for k, v in got.items()} == {k: tuple(v) for k, v in latest.items()}
    risks = {r.route_id: r for r in rt.realtime_route_risk(spark, folder).collect()}
    for route, w in latest.items():
        risk = 0.5 * min(w.avg_abs_prediction_drift_seconds / 300, 1) + 0.5 * min(
            w.stddev_prediction_drift_seconds / 300, 1
        )
        assert risks[route].realtime_risk == pytest.approx(risk)
        label = "unstable realtime predictions" if risk > 0.5 and w.update_count > 0 and w.stop_count > 0 else None
        assert risks[route].realtime_explanation == label
    stop_windows = rt.stop_reliability_windows(spark, folder).collect()
    by_end = defaultdict(list)
    for w in stop_windows:
        by_end[w.window_end].append(w.avg_abs_prediction_drift_seconds)
    want = sorted((k, sum(v) / len(v)) for k, v in by_end.items())[:200]
    got_t = [(r.window_end, r.drift) for r in rt.drift_timeline(spark, folder).collect()]
    assert [g[0] for g in got_t] == [w[0] for w in want]
    assert [g[1] for g in got_t] == pytest.approx([w[1] for w in want])


def test_backfill_and_retention(spark, folder):
    windows = rt.route_reliability_windows(spark, folder)
    written = rt.realtime_backfill(spark, folder)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, windows.collect()))
    now = rt.RETENTION_NOW
    cutoff = now - dt.timedelta(hours=24)
    report = {r.table_name: r for r in rt.realtime_retention(spark, folder, now).collect()}
    route_rows = windows.collect()
    old = sum(1 for w in route_rows if w.window_end.replace(tzinfo=dt.timezone.utc) < cutoff)
    assert report["realtime_route_reliability"].deleted_rows == old
    assert report["realtime_route_reliability"].remaining_rows == len(route_rows) - old
    stop_rows = rt.stop_reliability_windows(spark, folder).count()
    stop = report["realtime_stop_reliability"]
    assert stop.deleted_rows + stop.remaining_rows == stop_rows


def test_publish_keeps_payloads(spark, sf001):
    out = rt.feed_record_publish(spark, sf001).collect()
    src = {(p, o): v for p, o, v in _records(sf001)}
    assert len(out) == len(src)
    for r in out:
        assert r.topic == "gtfs.trip_updates" and r.key is None
        assert bytes(r.value) == src[(r.source_partition, r.source_offset)]
        assert [h.key for h in r.headers] == ["feed"]


def test_drift_blocks_do_not_change_the_result(spark, folder):
    from transitscore.operators.realtime import prediction_drift

    rows, _ = brute_decode(_records(folder))
    decoded = rt.trip_update_decode(spark, folder)
    for block in (1, 3, 7):
        got = sorted(tuple(r) for r in prediction_drift(decoded, block_offsets=block).collect())
        assert got == sorted(brute_drift(rows))


def test_retention_when_everything_has_expired(spark, sf001):
    late = rt.RETENTION_NOW + dt.timedelta(days=30)
    report = rt.realtime_retention(spark, sf001, late).collect()
    assert len(report) == 2 and all(r.remaining_rows == 0 and r.deleted_rows > 0 for r in report)


def test_text_that_is_not_utf8_makes_a_record_corrupt(spark):
    from transitscore.sources import messages
    from transitscore.sources.gtfs_realtime import feed_message_class

    # An invented message whose trip id gets an invalid byte.
    message = feed_message_class()()
    message.header.gtfs_realtime_version = "2.0"
    entity = message.entity.add()
    entity.id = "1"
    entity.trip_update.trip.trip_id, entity.trip_update.trip.route_id = "TRIPX", "R"
    update = entity.trip_update.stop_time_update.add()
    update.stop_id, update.arrival.time = "S", 5
    good = message.SerializeToString()
    rows = [("t", 0, i, None, None, v, None) for i, v in enumerate([good, good.replace(b"TRIPX", b"TRIP\xff")])]
    records = spark.createDataFrame(rows, messages.RECORD_SCHEMA)
    assert [r.offset for r in messages.trip_update_decode(records).collect()] == [0]
    assert [r.offset for r in messages.corrupt_message_quarantine(records).collect()] == [1]
