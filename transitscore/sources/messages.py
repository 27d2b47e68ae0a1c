"""Captured realtime broker records: decoding, feed headers, quarantine and publishing.

Records carry the broker's columns (``topic, partition, offset, timestamp, key, value,
headers``). Payload decoding is the one step Spark has no built-in for without the protobuf
connector, so it runs as an Arrow-batched ``mapInArrow`` over the binary column: each task
decodes its own records and emits one row per record with its stop updates nested, which the
JVM then explodes and filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.compute as pc
from google.protobuf.message import DecodeError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitscore.sources.gtfs_realtime import feed_message_class

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, "
    "value binary, headers array<struct<key:string,value:binary>>"
)

STREAM_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary, feed string"
CORRUPT_SCHEMA = "partition int, offset bigint, feed string, value_length int"

_UPDATE_TYPE = pa.struct(
    [
        ("entity_idx", pa.int32()),
        ("update_idx", pa.int32()),
        ("trip_id", pa.string()),
        ("route_id", pa.string()),
        ("stop_id", pa.string()),
        ("arrival_time", pa.int64()),
        ("arrival_has_time", pa.bool_()),
    ]
)
# Stop time updates of a message, and how many of them carry each field.
SUPPLIED = ("stop_update", "arrival_time", "arrival_delay", "departure_time", "departure_delay")
_DECODED_ARROW = pa.schema(
    [
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("feed", pa.string()),
        ("value_length", pa.int32()),
        ("decoded", pa.bool_()),
        ("feed_timestamp", pa.int64()),
        ("updates", pa.list_(_UPDATE_TYPE)),
        ("supplied", pa.list_(pa.int64())),
    ]
)
DECODED_SCHEMA = (
    "partition int, offset bigint, feed string, value_length int, decoded boolean, "
    "feed_timestamp bigint, "
    "updates array<struct<entity_idx:int,update_idx:int,trip_id:string,route_id:string,"
    "stop_id:string,arrival_time:bigint,arrival_has_time:boolean>>, supplied array<bigint>"
)

DECODED_COLUMNS = (
    "partition", "offset", "entity_idx", "update_idx", "trip_id", "route_id", "stop_id",
    "arrival_time", "feed_timestamp",
)


class CorruptPayloadError(ValueError):
    """Raised in fail-fast mode for the first payload that does not decode."""


def feed_header(headers: Column | str = "headers", name: str = "feed") -> Column:
    """The value of the first header with key ``name``, decoded as UTF-8; NULL if none."""
    hs = F.col(headers) if isinstance(headers, str) else headers
    first = F.try_element_at(F.filter(hs, lambda h: h["key"] == F.lit(name)), F.lit(1))
    return F.decode(first["value"], "UTF-8")


def _stop_updates(message) -> list[tuple]:
    """Arrival predictions of one decoded message, as the fields of ``_UPDATE_TYPE``, with the
    skipping rules applied. An absent time reads as 0."""
    rows = []
    for entity_idx, entity in enumerate(message.entity):
        if not entity.HasField("trip_update"):
            continue
        trip_id, route_id = entity.trip_update.trip.trip_id, entity.trip_update.trip.route_id
        if not trip_id or not route_id:
            continue
        for update_idx, update in enumerate(entity.trip_update.stop_time_update):
            stop_id = update.stop_id
            if not stop_id or not update.HasField("arrival"):
                continue
            # The parser gives text that is not valid UTF-8 as bytes.
            if not type(trip_id) is type(route_id) is type(stop_id) is str:
                raise UnicodeError("an id is not valid UTF-8")
            arrival = update.arrival
            rows.append((entity_idx, update_idx, trip_id, route_id, stop_id, arrival.time, arrival.HasField("time")))
    return rows


def _supplied(message) -> list[int]:
    """The counts that ``SUPPLIED`` names, over all stop time updates, also those without ids."""
    found = [u for e in message.entity if e.HasField("trip_update") for u in e.trip_update.stop_time_update]
    events = [[u.arrival for u in found], [u.departure for u in found]]
    return [len(found), *(sum(x.HasField(field) for x in side) for side in events for field in ("time", "delay"))]


def _decoded_row(
    message_class, value: bytes | None, count_supplied: bool
) -> tuple[bool, int | None, list[tuple], list[int] | None]:
    """Whether a payload decodes, its header time, its stop updates and, on request, what ``SUPPLIED`` counts."""
    if value is None:
        return False, None, [], None
    message = message_class()
    try:
        message.ParseFromString(value)
        updates = _stop_updates(message)
    except (DecodeError, UnicodeError):
        return False, None, [], None
    return True, message.header.timestamp, updates, _supplied(message) if count_supplied else None


def _update_lists(updates: list[list[tuple]]) -> pa.ListArray:
    """The updates of each record as one Arrow column, built field by field."""
    ends = accumulate(map(len, updates), initial=0)
    columns = list(zip(*chain.from_iterable(updates))) or [()] * _UPDATE_TYPE.num_fields
    fields = [_UPDATE_TYPE.field(i) for i in range(_UPDATE_TYPE.num_fields)]
    rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


#: Stop updates after which the decoder passes on what it has. A payload of a few kB holds hundreds of them, so
#: all those of an incoming batch would take many times its memory.
UPDATES_AT_ONCE = 20_000


def _decode_batches(fail_fast: bool, count_supplied: bool = False, updates_at_once: int = UPDATES_AT_ONCE):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message_class = feed_message_class()
        for batch in batches:
            begin, held, rows = 0, 0, []
            for i, value in enumerate(batch.column("value")):
                rows.append(_decoded_row(message_class, value.as_py(), count_supplied))
                if fail_fast and not rows[-1][0]:
                    partition, offset = batch.column("partition")[i], batch.column("offset")[i]
                    raise CorruptPayloadError(f"payload at partition {partition} offset {offset} does not decode")
                held += len(rows[-1][2])
                if held >= updates_at_once or i + 1 == batch.num_rows:
                    yield _decoded_batch(batch.slice(begin, len(rows)), rows)
                    begin, held, rows = i + 1, 0, []

    return decode


def _decoded_batch(records: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    decoded, stamps, updates, supplied = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [
            records.column("partition").cast(pa.int32()),
            records.column("offset").cast(pa.int64()),
            records.column("feed"),
            pc.binary_length(records.column("value")).cast(pa.int32()),
            pa.array(decoded, pa.bool_()),
            pa.array(stamps, pa.int64()),
            _update_lists(updates),
            pa.array(supplied, pa.list_(pa.int64())),
        ],
        schema=_DECODED_ARROW,
    )


def decode_records(records: DataFrame, fail_fast: bool = False, count_supplied: bool = False) -> DataFrame:
    """One row per record: its feed, payload size, whether it decoded, its header time and
    its arrival updates. ``count_supplied`` fills ``supplied``, which takes as long again."""
    return records.select(
        "partition", "offset", "value", feed_header().alias("feed")
    ).mapInArrow(
        _decode_batches(fail_fast, count_supplied), DECODED_SCHEMA
    )


def trip_update_rows(decoded: DataFrame, keep_missing_time: bool = True) -> DataFrame:
    """Stop-update rows of decoded records, keyed by ``(partition, offset, entity_idx,
    update_idx)``. An arrival without a time counts as 0 unless ``keep_missing_time`` is off."""
    rows = decoded.where("decoded").select(
        "partition", "offset", "feed_timestamp", F.inline("updates")
    )
    if not keep_missing_time:
        rows = rows.where("arrival_has_time")
    return rows.select(*DECODED_COLUMNS)


def trip_update_decode(
    records: DataFrame, fail_fast: bool = False, keep_missing_time: bool = True
) -> DataFrame:
    """Predicted arrivals, one row per usable stop update. Corrupt payloads are skipped, or
    fail the job in ``fail_fast`` mode."""
    return trip_update_rows(decode_records(records, fail_fast), keep_missing_time)


def corrupt_message_quarantine(records: DataFrame) -> DataFrame:
    """Records whose payload is NULL or does not decode, with their feed and payload size."""
    return (
        decode_records(records)
        .where(~F.col("decoded"))
        .select("partition", "offset", "feed", "value_length")
    )


def realtime_feed_health(records: DataFrame) -> DataFrame:
    """Per feed: its records, those that do not decode, and over the others how many stop time
    updates there are and carry each time and delay. A field that is present with 0 counts."""
    return decode_records(records, count_supplied=True).groupBy("feed").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(~F.col("decoded")).alias("corrupt_count"),
        *(F.coalesce(F.sum(F.col("supplied")[i]), F.lit(0)).alias(f"{name}_count") for i, name in enumerate(SUPPLIED)),
        F.max("feed_timestamp").alias("last_feed_timestamp"),
    )


def feed_record_publish(records: DataFrame, topic: str = "gtfs.trip_updates") -> DataFrame:
    """Records ready to publish: payload unchanged, no key, one ``feed`` header. Source
    partition and offset identify each record; a writer keyed by feed keeps offset order."""
    feed = feed_header()
    return records.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.array(
            F.struct(F.lit("feed").alias("key"), F.encode(feed, "UTF-8").alias("value"))
        ).alias("headers"),
    )


def feed_stream_columns(records: DataFrame) -> DataFrame:
    """The record columns a stream consumer reads, with the feed header decoded."""
    return records.select(
        "topic", "partition", "offset", "timestamp", "value", feed_header().alias("feed")
    )
