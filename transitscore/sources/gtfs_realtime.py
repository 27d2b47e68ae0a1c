"""The part of the GTFS-Realtime message schema (proto2) that the drift jobs read.

Field numbers follow the public GTFS-Realtime specification. The descriptor is built at run
time with the protobuf runtime, so no generated bindings are needed on the executors; each
Python worker builds it once.
"""

from __future__ import annotations

from functools import lru_cache

# (message, [(field, number, label, type, message type or None)]) from the public spec; only
# the fields the jobs read are declared, everything else is skipped as unknown fields.
_SCHEMA = (
    ("FeedHeader", (
        ("gtfs_realtime_version", 1, "required", "string", None),
        ("timestamp", 3, "optional", "uint64", None),
    )),
    ("StopTimeEvent", (
        ("delay", 1, "optional", "int32", None),
        ("time", 2, "optional", "int64", None),
    )),
    ("StopTimeUpdate", (
        ("stop_sequence", 1, "optional", "uint32", None),
        ("arrival", 2, "optional", "message", "StopTimeEvent"),
        ("departure", 3, "optional", "message", "StopTimeEvent"),
        ("stop_id", 4, "optional", "string", None),
    )),
    ("TripDescriptor", (
        ("trip_id", 1, "optional", "string", None),
        ("start_date", 3, "optional", "string", None),
        ("route_id", 5, "optional", "string", None),
    )),
    ("TripUpdate", (
        ("trip", 1, "required", "message", "TripDescriptor"),
        ("stop_time_update", 2, "repeated", "message", "StopTimeUpdate"),
    )),
    ("FeedEntity", (
        ("id", 1, "required", "string", None),
        ("trip_update", 3, "optional", "message", "TripUpdate"),
    )),
    ("FeedMessage", (
        ("header", 1, "required", "message", "FeedHeader"),
        ("entity", 2, "repeated", "message", "FeedEntity"),
    )),
)


@lru_cache(maxsize=1)
def feed_message_class():
    """The ``FeedMessage`` class, built once per Python process."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FieldDescriptorProto
    labels = {
        "optional": fd.LABEL_OPTIONAL,
        "required": fd.LABEL_REQUIRED,
        "repeated": fd.LABEL_REPEATED,
    }
    types = {
        "string": fd.TYPE_STRING,
        "uint64": fd.TYPE_UINT64,
        "uint32": fd.TYPE_UINT32,
        "int64": fd.TYPE_INT64,
        "int32": fd.TYPE_INT32,
        "message": fd.TYPE_MESSAGE,
    }
    package = "transitscore.gtfs_realtime"
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="transitscore_gtfs_realtime.proto", package=package, syntax="proto2"
    )
    for message_name, fields in _SCHEMA:
        message = file_proto.message_type.add(name=message_name)
        for name, number, label, kind, type_name in fields:
            field = message.field.add(
                name=name, number=number, label=labels[label], type=types[kind]
            )
            if type_name:
                field.type_name = f".{package}.{type_name}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{package}.FeedMessage"))
