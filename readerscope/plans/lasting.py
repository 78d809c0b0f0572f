"""Jobs on tables that last between runs: weekly loads that catch up, registrations, and deletions from all of history."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators import features as fe
from readerscope.operators import loads as ld
from readerscope.operators import quality as qa
from readerscope.sources import Tables, checkpointed, conform_schema, new_workspace
from readerscope.sources.lasting import BucketedTable, LastingTables
from readerscope.sources.snapshots import delete_folder

#: Sources that arrive in weekly loads, with the column that says when an activity took place.
WEEKLY_SOURCES = {"web_events": "event_timestamp", "social_events": "engaged_at", "affiliate_clicks": "click_timestamp"}
LATE_DAYS = 7
LOAD_WEEK = "load_week"


def quarantine_name(table: str) -> str:
    return f"quarantine/{table}"


def _week() -> Column:
    return F.date_trunc("week", F.col("created_at")).cast("date")


def _load_source(tables: LastingTables, export: DataFrame, users: DataFrame, table: str,
                 week: _dt.date | None) -> tuple[dict[str, list[str]], dict[str, int]]:
    """One source's rows of one week: (new folders, figures). Rows whose key is stored, and rejects known by key and reasons, are left out."""
    key, at = schemas.PRIMARY_KEYS[table], WEEKLY_SOURCES[table]
    # A plain range, so that the scan can leave out other weeks.
    of_week = (F.col("created_at").isNull() if week is None else
               F.col("created_at").between(F.lit(week).cast("timestamp_ntz"), F.lit(week + _dt.timedelta(7)).cast("timestamp_ntz"))
               & (F.col("created_at") < F.lit(week + _dt.timedelta(7)).cast("timestamp_ntz")))
    marked = qa.constraint_reasons(conform_schema(export.filter(of_week), table), table, users).persist()
    try:
        seen = marked.agg(F.count(F.lit(1)).alias("delivered"), F.countDistinct(key).alias("ids"), F.min(at).alias("first"),
                          F.max(at).alias("last"), F.count_if(F.size("reasons") > 0).alias("rejects")).first()
        if not seen["delivered"]:
            return {}, {}
        accepted = marked.filter(F.size("reasons") == 0).drop("reasons").distinct()
        stored = tables.read(table)
        if stored is not None:
            # A copy has the time of its original, so only stored rows of the same span are read.
            accepted = accepted.join(stored.filter(F.col(at).between(seen["first"], seen["last"])).select(key), key, "left_anti")
        late = F.count_if(F.timestamp_diff("MICROSECOND", F.col(at), F.col("created_at")) > LATE_DAYS * 86_400_000_000)
        folder, figures = tables.write(table, accepted.select(*schemas.columns(table)), late=late)
        added = {table: [folder]} if figures["rows"] else {}
        rejected = 0
        if seen["rejects"]:
            rows, known = marked.filter(F.size("reasons") > 0).distinct(), tables.read(quarantine_name(table))
            if known is not None:
                known = known.select(F.col(key).alias("_key"), F.col("reasons").alias("_reasons"))
                rows = rows.join(known, F.col(key).eqNullSafe(F.col("_key")) & (F.col("reasons") == F.col("_reasons")), "left_anti")
            folder, found = tables.write(quarantine_name(table), rows)
            rejected = found["rows"]
            if rejected:
                added[quarantine_name(table)] = [folder]
        before = max((f[table]["stored_after"] for f in tables.steps.values() if table in f), default=0)
        return added, {"delivered": seen["delivered"], "repeated": seen["delivered"] - seen["ids"], "rejected": rejected,
                       "appended": figures["rows"], "late": figures["late"], "stored_after": before + figures["rows"]}
    finally:
        marked.unpersist()


def load_week(tables: LastingTables, exports: Mapping[str, DataFrame], users: DataFrame, week: _dt.date | None) -> bool:
    """Append one week of all sources to the tables as a single step; returns whether anything changed.

    A week that was loaded before changes nothing and keeps its first figures.
    """
    with ThreadPoolExecutor(max_workers=len(exports)) as pool:
        loaded = dict(zip(exports, pool.map(lambda item: _load_source(tables, item[1], users, item[0], week), exports.items()),
                          strict=True))
    added = {name: folders for found, _ in loaded.values() for name, folders in found.items()}
    step = f"week {week}"
    if step not in tables.steps:
        tables.finish(step, added, figures={table: figures for table, (_, figures) in loaded.items() if figures})
    elif added:
        tables.finish(f"{step}, again {_dt.datetime.now(_dt.timezone.utc).isoformat()}", added,
                      figures={table: figures for table, (_, figures) in loaded.items() if table in added})
    return bool(added)


def _lay_out(export: DataFrame, weeks: Iterable[_dt.date | None], folder: str) -> DataFrame:
    """The export's rows of the given weeks, written by week to a new folder, so that a week is read without the others."""
    known = [w for w in weeks if w is not None]
    wanted = F.col(LOAD_WEEK).isin(known) if known else F.lit(False)
    if None in weeks:
        wanted |= F.col(LOAD_WEEK).isNull()
    rows = export.withColumn(LOAD_WEEK, _week()).filter(wanted)
    rows.write.partitionBy(LOAD_WEEK).parquet(folder)
    return export.sparkSession.read.schema(rows.schema).parquet(folder)


def catch_up(tables: LastingTables, exports: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """Load all weeks that aren't loaded yet, in order, each on what the week before left; returns one row per source and week.

    After a stop, a new call goes on with the first unfinished week. The exports are read once and laid out by week for the time of the call.
    """
    weeks = set()
    for export in exports.values():
        weeks.update(r[0] for r in export.select(_week().alias("week")).distinct().collect())
    missing = sorted((w for w in weeks if f"week {w}" not in tables.steps), key=lambda w: w or _dt.date.min)
    if missing:
        folder = new_workspace(tables.spark, "exports_by_week")
        try:
            laid_out = {name: _lay_out(export, missing, f"{folder}/{name}") for name, export in exports.items()}
            for week in missing:
                of_week = F.col(LOAD_WEEK).eqNullSafe(F.lit(week).cast("date"))
                load_week(tables, {name: rows.filter(of_week).drop(LOAD_WEEK) for name, rows in laid_out.items()}, users, week)
        finally:
            delete_folder(tables.spark, folder)
    counts = ("delivered", "repeated", "rejected", "appended", "late", "stored_after")
    rows = [(table, week, *[figures[c] for c in counts]) for week in weeks
            for table, figures in tables.steps[f"week {week}"].items()]
    return tables.spark.createDataFrame(rows, "source STRING, week_start DATE, " + ", ".join(f"{c} BIGINT" for c in counts))


def catch_up_weeks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the tenant's weekly exports into the lasting tables under ``store`` (a new place unless one is given)."""
    t = Tables(spark, root)
    tables = LastingTables(spark, store or f"{new_workspace(spark, 'weekly_loads')}/tables")
    return catch_up(tables, {name: t[name] for name in WEEKLY_SOURCES}, t.users.select("user_id"))


def load_registrations(tables: LastingTables, export: DataFrame) -> DataFrame:
    """Upsert a registration export into the lasting ``users`` table in one step and return the table.

    Rejected rows go to the quarantine with all their reasons. An export that was loaded before changes neither.
    """
    stored = tables.read("users")
    if stored is None:
        stored = conform_schema(tables.spark.createDataFrame([], schemas.SCHEMAS["users"]), "users")
    accepted, rejected = (checkpointed(rows) for rows in ld.prepare_registrations(export, stored))
    known = tables.read(quarantine_name("users"))
    if known is not None:
        rejected = rejected.join(known, [rejected[c].eqNullSafe(known[c]) for c in known.columns], "left_anti")
    added, removed = {}, []
    if not accepted.join(stored, [accepted[c].eqNullSafe(stored[c]) for c in accepted.columns], "left_anti").isEmpty():
        merged = stored.join(accepted, "user_id", "left_anti").select(*accepted.columns).unionByName(accepted)
        added["users"], removed = [tables.write("users", merged)[0]], tables.folders("users")
    if not rejected.isEmpty():
        added[quarantine_name("users")] = [tables.write(quarantine_name("users"), rejected)[0]]
    if added:
        tables.finish(f"registrations {_dt.datetime.now(_dt.timezone.utc).isoformat()}", added, removed)
    return tables.read("users")


def history_name(table: str, version: str) -> str:
    """Name under which a version of a table is kept."""
    return f"{table}/{version}"


def erase_from_history(tables: LastingTables, request: DataFrame) -> DataFrame:
    """Delete the requested users (``user_id``) from every stored version of every table, all at once.

    Only versions that hold a requested user are written anew. Their old files are deleted once
    no table uses them, if this run wrote them; files of earlier runs are left to the store's clean-up, which finds them in the log. Returns the rows of each version before and
    after. A second run finds nothing left to remove.
    """
    request = checkpointed(request.select("user_id").filter("user_id is not null").distinct())
    versions = [name for name in tables.names() if name.split("/")[0] in schemas.TABLES]

    def rewrite(name: str) -> tuple[tuple, list[str], list[str]]:
        table, version = name.split("/")
        rows = tables.read(name)
        # One row a user, so that a busy user's rows never meet in the join.
        held = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        total, hit = held.join(request.withColumn("gone", F.lit(True)), "user_id", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("gone"), F.col("n"))), F.lit(0))).first()
        removed = hit if table in schemas.DELETE_CASCADE else 0
        counts = (table, _dt.date.fromisoformat(version), total, removed, hit - removed, total - removed)
        if not hit:
            return counts, [], []
        return counts, [tables.write(name, ld.without_users(rows, table, request))[0]], tables.folders(name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        done = dict(zip(versions, pool.map(rewrite, versions), strict=True))
    old = [folder for _, _, folders in done.values() for folder in folders]
    if old:
        tables.finish(f"erasure {_dt.datetime.now(_dt.timezone.utc).isoformat()}",
                      {name: new for name, (_, new, _) in done.items() if new}, old)
        tables.discard(old)
    return tables.spark.createDataFrame([counts for counts, _, _ in done.values()],
                                        "table_name STRING, version DATE, rows_before BIGINT, rows_removed BIGINT, "
                                        "rows_nulled BIGINT, rows_after BIGINT")


ACTIVITY_SOURCES = ("web_events", "social_events", "affiliate_clicks")


def refresh_touched_readers(features: BucketedTable, sources: Mapping[str, DataFrame], load: Mapping[str, DataFrame],
                            as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Renew the stored feature rows of the readers that a load of new activity touches; everybody else's rows stay.

    ``sources`` are all tables of the feature build with the load in them, ``load`` holds the new rows of the
    activity tables. Only the touched readers' history is aggregated, and only buckets with a changed row are rewritten, in
    one step. Returns (user_id, loaded_rows) with the reader's new feature row. The same load again changes nothing.
    """
    loaded = None
    for name, rows in load.items():
        # Copies of a delivered row count once.
        mine = rows.select(schemas.PRIMARY_KEYS[name], "user_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
        loaded = mine if loaded is None else loaded.unionByName(mine)
    touched = checkpointed(loaded.groupBy("user_id").agg(F.sum("loaded_rows").alias("loaded_rows"))
                           .join(sources["users"].select("user_id"), "user_id"))
    ids = touched.select("user_id")
    theirs = {name: rows.join(ids, "user_id", "left_semi") for name, rows in sources.items()}
    renewed = checkpointed(fe.build_feature_store(as_of=as_of, **theirs))
    buckets = features.touched(renewed)
    stored = features.read(buckets)
    if stored is not None:
        changed = renewed.join(stored, [renewed[c].eqNullSafe(stored[c]) for c in renewed.columns], "left_anti")
        buckets = features.touched(changed)
        stored = features.read(buckets) if buckets else None
    if buckets:
        inside = renewed.filter(features.bucket().isin(*buckets))
        merged = inside if stored is None else stored.join(ids, "user_id", "left_anti").select(*inside.columns).unionByName(inside)
        features.tables.finish(f"refresh {_dt.datetime.now(_dt.timezone.utc).isoformat()}", *features.stage(merged, buckets))
    return touched.join(renewed, "user_id")
