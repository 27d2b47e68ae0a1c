"""Decoding holds few stop updates at a time, however many records arrive together (messages made up for the test)."""

from __future__ import annotations

import pyarrow as pa

from transitscore.sources import messages
from transitscore.sources.gtfs_realtime import feed_message_class


def _payload(number: int, updates: int) -> bytes:
    message = feed_message_class()()
    message.header.gtfs_realtime_version = "2.0"
    message.header.timestamp = 1000 + number
    entity = message.entity.add(id="e")
    entity.trip_update.trip.trip_id, entity.trip_update.trip.route_id = f"T{number}", "R"
    for i in range(updates):
        entity.trip_update.stop_time_update.add(stop_id=f"S{i}").arrival.time = number * 1000 + i
    return message.SerializeToString()


def test_updates_are_passed_on_before_all_records_are_decoded():
    sizes = [700 if i % 7 else 0 for i in range(100)]
    values = [_payload(i, n) for i, n in enumerate(sizes)]
    values[50], values[51] = None, b"not a message"
    records = pa.record_batch(
        {"partition": pa.array([0] * 100, pa.int32()), "offset": pa.array(range(100), pa.int64()), "value": values, "feed": ["f"] * 100}
    )
    found = list(messages._decode_batches(fail_fast=False)(iter([records])))
    assert len(found) > 1 and max(len(b.column("updates").flatten()) for b in found) < 20_000 + 700
    rows = [row for batch in found for row in batch.to_pylist()]
    assert [r["offset"] for r in rows] == list(range(100))
    assert [r["value_length"] for r in rows] == [None if v is None else len(v) for v in values]
    assert [r["offset"] for r in rows if not r["decoded"]] == [50, 51]
    for row, size in zip(rows, sizes):
        times = [row["offset"] * 1000 + i for i in range(size)] if row["decoded"] else []
        assert [u["arrival_time"] for u in row["updates"]] == times
        assert {u["trip_id"] for u in row["updates"]} <= {f"T{row['offset']}"}
