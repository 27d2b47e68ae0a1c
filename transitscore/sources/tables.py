"""Reading the raw tables and locating the job's working storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw column lists of the four timetable members the models read. A member that lacks an
# optional column gets it as a NULL text column, so staging never depends on which optional
# columns one feed happens to ship.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "stop_times": (
        "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
        "pickup_type", "drop_off_type", "timepoint", "track", "note_id",
    ),
    "trips": (
        "route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "block_id",
        "shape_id", "trip_short_name", "wheelchair_accessible", "peak_offpeak",
    ),
    "stops": (
        "stop_id", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id", "stop_url",
        "location_type", "parent_station", "stop_code", "wheelchair_boarding",
    ),
    "transfers": (
        "from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time",
        "from_route_id", "to_route_id", "from_trip_id", "to_trip_id",
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def with_text_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Adds the missing ``columns`` as NULL text, keeping the existing ones."""
    present = set(df.columns)
    missing = [F.lit(None).cast("string").alias(c) for c in columns if c not in present]
    return df.select("*", *missing) if missing else df


def empty_text_table(spark: SparkSession, columns: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))


def read_raw_timetable(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw timetable table with every column the models read (absent ones NULL)."""
    return with_text_columns(read_table(spark, data_dir, name), RAW_COLUMNS[name])


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); a job never falls
    back to a machine-local temporary folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared working folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)."
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared working root, owned by one run of one job."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table in a new folder of the shared working storage and reads it back.

    The table survives lost executors and cuts the lineage, so no later step computes it again.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API so any shared store works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Removes a folder this job created in the same run (never a caller's path)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]


__all__ = [
    "RAW_COLUMNS", "table_path", "read_table", "with_text_columns", "empty_text_table",
    "read_raw_timetable", "work_root", "new_run_folder", "stored", "path_exists",
    "delete_own_path", "list_children",
]
