"""The static refresh: archives → raw text tables → fourteen model tables → route scores.

Each refresh writes new versions under a warehouse folder and only then moves the
``CURRENT`` marker, so a failed run leaves the previous raw and model tables readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.operators import changes, scores, transfers
from transitscore.operators.staging import require_clean_stop_times
from transitscore.plans.static import StaticModels
from transitscore.sources import archives as az
from transitscore.sources.tables import (
    RAW_COLUMNS,
    empty_text_table,
    list_children,
    new_run_folder,
    path_exists,
    read_table,
    stored,
    with_text_columns,
)

MODEL_TABLES = (
    "stg_stop_times", "stg_trips", "stg_stops", "stg_transfers", "route_frequency",
    "route_frequency_summary", "stop_connectivity", "route_stop_connectivity",
    "route_headway_stability", "transfer_events", "transfer_risk", "route_transfer_risk",
    "route_reliability", "route_explanations",
)
#: Model tables by route whose rows stay valid while the route and its stations are unchanged.
TABLES_CARRIED_OVER = ("route_frequency", "route_stop_connectivity", "route_headway_stability", "transfer_risk")


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_archives")


def gtfs_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return az.gtfs_archive_scan(_archives(spark, data_dir))


def gtfs_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return az.csv_cells(az.csv_records(_archives(spark, data_dir)))


def feed_union(spark: SparkSession, data_dir: str, table_name: str = "trips") -> DataFrame:
    archives = _archives(spark, data_dir)
    layouts = az.table_layouts(az.archive_members(archives))
    return az.feed_union(az.csv_records(archives, layouts), table_name, layouts[table_name])


def load_raw_tables(spark: SparkSession, archives: DataFrame, raw_root: str) -> DataFrame:
    """Writes every raw table found in the archives under ``raw_root`` (replacing it in full)
    and empties raw tables listed under ``raw_root`` that no archive contains any more.

    The archives are parsed once into a record table partitioned by raw table name; each raw
    table is then cut from its own partition. Returns ``table_name, row_count,
    column_count`` of the written tables.
    """
    az.require_archives(archives)
    layouts = az.table_layouts(az.archive_members(archives))
    staging = f"{raw_root}/_records"
    az.csv_records(archives, layouts).write.mode("overwrite").partitionBy("table_name").parquet(staging)
    records = spark.read.schema(az.RECORD_SCHEMA).parquet(staging)
    report = []
    existing = set(list_children(spark, raw_root))
    for table, columns in sorted(layouts.items()):
        if not columns:
            # Members without even a header line: no columns to store, no records.
            report.append((table, 0, 0))
            continue
        az.feed_union(records, table, columns).write.mode("overwrite").parquet(f"{raw_root}/{table}")
        count = spark.read.parquet(f"{raw_root}/{table}").count()
        report.append((table, count, len(columns)))
    loaded = {t for t, _, n in report if n}
    for stale in sorted(existing):
        if stale.startswith("_") or stale.startswith(".") or stale in loaded:
            continue
        old = spark.read.parquet(f"{raw_root}/{stale}")
        spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(f"{raw_root}/{stale}")
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_count int")


def raw_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "raw-feed-load")
    return load_raw_tables(spark, _archives(spark, data_dir), f"{root}/raw")


def snapshot_archives(archives: DataFrame, snapshot_root: str, run_id: str) -> None:
    """Keeps the run's archives byte-for-byte under ``run_id=<stamp>``; writing the same
    run again replaces only that run's partition."""
    (
        archives.where(F.col("path").endswith(".zip"))
        .select(
            F.lit(run_id).alias("run_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            "length",
            "content",
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(snapshot_root)
    )


SNAPSHOT_RUN_ID = "20270104T030000Z"


def raw_snapshot_archive(spark: SparkSession, data_dir: str, run_id: str = SNAPSHOT_RUN_ID) -> DataFrame:
    """Snapshot of the archives under a run stamp passed in; returns the stored snapshot."""
    root = f"{new_run_folder(spark, 'raw-snapshot')}/snapshots"
    snapshot_archives(_archives(spark, data_dir), root, run_id)
    return spark.read.parquet(root).select("run_id", "file_name", "length", "content")


def _replace(models: StaticModels, name: str, df: DataFrame, root: str, spark: SparkSession, **opts):
    path = f"{root}/{name}"
    writer = df.write.mode("overwrite")
    if opts.get("partition_by"):
        writer = writer.partitionBy(opts["partition_by"])
    writer.parquet(path)
    table = spark.read.parquet(path)
    models.__dict__[name] = table
    return table


def changes_folder(model_root: str) -> str:
    """Where a build keeps the tables by which a later one finds the routes that changed."""
    return f"{model_root}-changes"


def build_model_tables(
    spark: SparkSession, models: StaticModels, model_root: str, config: ScoringConfig = DEFAULT, previous: str | None = None
) -> DataFrame:
    """Writes the fourteen model tables in dependency order, each replaced in full, and
    returns the published routes read from them. Each later model reads the stored tables
    of its inputs, so staging and event joins are computed once. Stop times are stored by
    arrival hour and sorted by trip and stop within each file.

    ``previous`` is the folder of an earlier build. Routes that the timetable since then leaves unchanged, with
    all that their features depend on, take their rows from there; the result is that of a full build. What a
    later build needs to tell this, and ``route_changes``, the routes computed now, lie in a folder beside."""
    stg = models.stg_stop_times.hint("rebalance", "arrival_hour").sortWithinPartitions("trip_id", "stop_id")
    _replace(models, "stg_stop_times", stg, model_root, spark, partition_by="arrival_hour")
    for name in ("stg_trips", "stg_stops", "stg_transfers"):
        _replace(models, name, getattr(models, name), model_root, spark)
    models.keep_stop_events()
    events = models.transfer_events.hint("rebalance", "station_id").sortWithinPartitions(
        "station_id", "route_id", "departure_seconds"
    )
    _replace(models, "transfer_events", events, model_root, spark)
    _replace(models, "stop_connectivity", models.stop_connectivity, model_root, spark)
    _replace(models, "service_prints", models.service_prints, changes_folder(model_root), spark)

    old = {}
    if previous is not None:
        old = {name: spark.read.parquet(f"{previous}/{name}") for name in ("stg_transfers", *TABLES_CARRIED_OVER)}
        prints = spark.read.parquet(f"{changes_folder(previous)}/service_prints")
        routes = changes.route_changes(
            prints, models.service_prints, old["stg_transfers"], models.stg_transfers, models.stg_stops
        )
    else:
        routes = models.service_prints.select("route_id", F.lit(True).alias("changed")).distinct()
    routes = _replace(models, "route_changes", routes, changes_folder(model_root), spark)
    source = models.around(routes.where("changed")) if old else models
    for name in TABLES_CARRIED_OVER:
        table = getattr(source, name)
        _replace(models, name, changes.carried_over(old[name], table, routes) if old else table, model_root, spark)

    # These have one row per route and follow from the tables above.
    _replace(models, "route_frequency_summary", models.route_frequency_summary, model_root, spark)
    route_risk = transfers.route_transfer_risk(
        models.transfer_risk.withColumn("risk_tenths", F.round(F.col("risk_score") * 10).cast("int"))
    )
    _replace(models, "route_transfer_risk", route_risk, model_root, spark)
    _replace(models, "route_reliability", models.route_reliability, model_root, spark)
    _replace(models, "route_explanations", models.route_explanations, model_root, spark)
    reliability = spark.read.parquet(f"{model_root}/route_reliability")
    explained = spark.read.parquet(f"{model_root}/route_explanations").select("route_id", "explanation")
    return reliability.join(explained, "route_id").select(
        "route_id", *scores.FEATURE_COLUMNS, "reliability_score", "explanation"
    )


def static_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds all model tables from the raw tables in ``data_dir`` and returns the
    published routes."""
    root = new_run_folder(spark, "static-models")
    return build_model_tables(spark, StaticModels.from_folder(spark, data_dir), f"{root}/models")


def _write_marker(spark: SparkSession, warehouse: str, version: str) -> None:
    """Moves ``CURRENT`` to a new version: written aside, then renamed over the old one in one step,
    so there is a current version at all times."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    final, aside = (hadoop.Path(f"{warehouse}/{name}") for name in ("CURRENT", f"_CURRENT.{version}"))
    conf = spark._jsc.hadoopConfiguration()
    out = final.getFileSystem(conf).create(aside, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(final.toUri(), conf).rename(aside, final, replace)


def current_version(spark: SparkSession, warehouse: str) -> str | None:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{warehouse}/CURRENT")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def published_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """The route scores and explanations of the current version of a warehouse."""
    version = current_version(spark, warehouse)
    if version is None:
        raise ValueError(f"{warehouse} has no published version")
    return spark.read.parquet(f"{warehouse}/versions/{version}/models/route_explanations")


def refresh_static(
    spark: SparkSession,
    archives: DataFrame,
    warehouse: str,
    run_id: str,
    config: ScoringConfig = DEFAULT,
    strict: bool = False,
) -> DataFrame:
    """The weekly refresh into ``warehouse``: validate, snapshot, load raw tables, set aside
    stop times that cannot be staged or joined (or fail in ``strict`` mode), rebuild the
    models under a new version, then publish it by moving ``CURRENT``. Only routes that changed since
    the current version are computed anew. Columns staging reads but a raw table lacks are NULL, and a
    missing transfers table counts as empty."""
    az.require_archives(archives)
    snapshot_archives(archives, f"{warehouse}/snapshots", run_id)
    version = f"{warehouse}/versions/{run_id}"
    models = archived_models(spark, archives, f"{version}/raw", config)
    if strict:
        require_clean_stop_times(models.raw_stop_times, models.raw_trips)
    models.stop_times_quarantine.write.mode("overwrite").parquet(f"{version}/quarantine/stop_times")
    current = current_version(spark, warehouse)
    previous = f"{warehouse}/versions/{current}/models"
    # A run that is repeated writes over its own tables, so it can't read them.
    known = current not in (None, run_id) and path_exists(spark, f"{changes_folder(previous)}/service_prints")
    published = build_model_tables(spark, models, f"{version}/models", config, previous if known else None)
    _write_marker(spark, warehouse, run_id)
    return published


def archived_models(
    spark: SparkSession, archives: DataFrame, raw_root: str, config: ScoringConfig = DEFAULT
) -> StaticModels:
    """The static models over the raw tables of ``archives``, which are loaded under ``raw_root``."""
    load_raw_tables(spark, archives, raw_root)

    def raw(name: str) -> DataFrame:
        path = f"{raw_root}/{name}"
        if name == "transfers" and not path_exists(spark, path):
            return empty_text_table(spark, RAW_COLUMNS[name])
        return with_text_columns(spark.read.parquet(path), RAW_COLUMNS[name])

    return StaticModels(raw("stop_times"), raw("trips"), raw("stops"), raw("transfers"), config)


def static_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives in ``data_dir`` to route scores and explanations, through a fresh warehouse."""
    warehouse = new_run_folder(spark, "static-refresh")
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return refresh_static(spark, _archives(spark, data_dir), warehouse, run_id)


def route_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest refresh changed: each route's score and explanation in the last two runs whose
    archives were kept. The first run counts as all new, and without any run there are no rows."""
    snapshots = read_table(spark, data_dir, "archive_snapshots")
    runs = [r.run_id for r in snapshots.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
    root = new_run_folder(spark, "route-score-changes")
    published = []
    for run in runs:
        archives = snapshots.where(F.col("run_id") == run).select(F.col("file_name").alias("path"), "content")
        published.append(stored(archived_models(spark, archives, f"{root}/{run}").published_routes, "published-routes"))
    none = spark.createDataFrame([], "route_id string, reliability_score double, explanation string")
    new, old = [*published, none, none][:2]
    return scores.score_changes(old, new)


def refresh_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each weekly refresh had to compute: runs the kept archives of every run through the refresh, oldest
    first, and counts the routes computed anew and those carried over from the run before."""
    snapshots = read_table(spark, data_dir, "archive_snapshots")
    warehouse = new_run_folder(spark, "refresh-scope")
    report = spark.createDataFrame([], "run_id string, computed_routes bigint, carried_routes bigint")
    for (run,) in snapshots.select("run_id").distinct().orderBy("run_id").collect():
        archives = snapshots.where(F.col("run_id") == run).select(
            F.col("file_name").alias("path"), "length", "content"
        )
        refresh_static(spark, archives, warehouse, run)
        routes = spark.read.parquet(f"{changes_folder(f'{warehouse}/versions/{run}/models')}/route_changes")
        report = report.union(routes.select(
            F.lit(run), F.count_if("changed"), F.count_if(~F.col("changed"))
        ))
    return report
