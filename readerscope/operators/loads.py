"""Loading source exports: conform, quarantine, de-duplicate, merge and delete.

Every load reads an export with its declared schema, splits rows that break a
declared constraint into a quarantine output (each with its reasons), and then
either appends rows whose key is not stored yet, replaces a table with a new
snapshot, or merges a change feed. Appends are idempotent: a rerun after a stop
finds its keys already stored and adds nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators.features import as_of_timestamp
from readerscope.operators.identity import resolve_by_email, resolve_by_external_id, user_email_keys
from readerscope.operators.quality import MOST_SENT_IDS, constraint_reasons, split_by_constraints
from readerscope.sources.snapshots import checkpointed, path_exists
from readerscope.sources.tables import conform_schema

SUBSCRIPTION_STATE = ("user_id", "plan_id", "status", "amount", "billing_cycle_count", "next_billing_date",
                      "started_at", "canceled_at", "payment_method", "updated_at")


def prepare_export(export: DataFrame, table: str, users: DataFrame | None, **options) -> tuple[DataFrame, DataFrame]:
    """Conform an export to the table's schema and split it into (accepted, rejected)."""
    conformed = conform_schema(export, table)
    return split_by_constraints(conformed, table, users, **options)


def partition_sizes(rows: DataFrame, partition_col: str) -> dict:
    """Row count per partition value (one small aggregate; an export spans few dates)."""
    return {r[0]: r[1] for r in rows.groupBy(partition_col).agg(F.count(F.lit(1))).collect()}


def new_rows(accepted: DataFrame, stored: DataFrame | None, key: str, partition_col: str | None = None,
             partition_values: list | None = None) -> DataFrame:
    """Accepted rows, one per key (delivered copies are identical rows), whose key is not stored yet.

    With ``partition_col``, only the stored partitions that the batch touches
    (``partition_values``) are read for the anti-join.
    """
    batch = accepted.distinct()
    if stored is None:
        return batch
    existing = stored.select(key, *([partition_col] if partition_col else []))
    if partition_col:
        values = partition_values if partition_values is not None else list(partition_sizes(batch, partition_col))
        existing = existing.filter(F.col(partition_col).isin(*values))
        return batch.join(existing, [partition_col, key], "left_anti")
    return batch.join(existing, key, "left_anti")


def new_rows_in_place(accepted: DataFrame, stored: DataFrame | None, key: str, partition_col: str,
                      partition_values: list) -> DataFrame | None:
    """Like :func:`new_rows`, but rows stay where they are unless their key may have come before.

    Only hashes of the keys are dealt out, to find those that repeat within the batch or are stored; rows with such a
    hash are then compared in full. None if too many keys repeat to send them to every task.
    """
    mark = F.xxhash64(key).alias("_repeated")
    marks = accepted.select(mark)
    if stored is not None:
        marks = marks.unionAll(stored.filter(F.col(partition_col).isin(*partition_values)).select(mark))
    repeated = checkpointed(marks.groupBy("_repeated").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_repeated"))
    if repeated.count() > MOST_SENT_IDS:
        return None
    again = F.xxhash64(accepted[key]) == repeated["_repeated"]
    compared = new_rows(accepted.join(F.broadcast(repeated), again, "left_semi"), stored, key, partition_col, partition_values)
    return accepted.join(F.broadcast(repeated), again, "left_anti").unionByName(compared)


def append_rows(rows: DataFrame, path: str, partition_col: str | None = None, sizes: dict | None = None,
                rows_per_file: int = 5_000_000, key: str | None = None) -> int:
    """Append rows to a Parquet table and return how many were written.

    For a partitioned append, each partition value is spread over about
    ``rows / rows_per_file`` writer tasks (a salted repartition), so a busy day
    neither lands in one task nor scatters small files across every task.
    """
    obs = Observation("append")
    out = rows
    if partition_col and sizes:
        spread = F.lit(1)
        for value, n in sizes.items():
            files = max(1, -(-int(n) // rows_per_file))
            if files > 1:
                spread = F.when(F.col(partition_col) == F.lit(value), F.lit(files)).otherwise(spread)
        salt = F.pmod(F.xxhash64(F.col(key)), spread) if key else F.lit(0)
        out = out.repartition(F.col(partition_col), salt)
    observed = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def quarantine(rejected: DataFrame, path: str, key: str) -> int:
    """Append rejected rows with their reasons to the quarantine folder; returns how many.

    A row that is there already, with the same key and reasons, is not added again, so loading an export twice changes nothing.
    """
    obs = Observation("quarantine")
    rows = rejected.withColumn("rejected_key", F.col(key).cast("string"))
    if path_exists(rejected.sparkSession, path):
        held = rejected.sparkSession.read.parquet(path).select(
            F.col("rejected_key").alias("_key"), F.col("reasons").alias("_reasons")).distinct()
        rows = rows.join(held, rows["rejected_key"].eqNullSafe(held["_key"]) & (rows["reasons"] == held["_reasons"]),
                         "left_anti")
    (rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path))
    return int(obs.get.get("rows", 0))


def refresh_newsletter(export: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """This week's full email-profile export, with unlinked profiles resolved by email.

    Returns (table, rejected). A profile's own user id is kept; otherwise the
    user with the same trimmed, lower-cased email (smallest id) is taken.
    """
    accepted, rejected = prepare_export(export, "newsletter", users)
    table = resolve_by_email(accepted, users)
    return table.select(*schemas.columns("newsletter")), rejected


#: Longest values, in characters, that a registration may bring.
REGISTRATION_LENGTHS = {"email": 254, "first_name": 100, "last_name": 100, "hashed_email": 64}


def prepare_registrations(export: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A registration export as (accepted user rows, rejected rows with their reasons).

    A missing age is 0 days, a missing registration flag is true, and a missing ``user_id`` is made from the email's SHA-256, so
    the same person gets the same id in each delivery. An email must be unique: rows are rejected if another row of the
    export or another stored user has it. Of several rows for one user, the one changed last counts.
    """
    made_id = F.conv(F.left(F.sha2(F.col("email").cast("string"), 256), F.lit(15)), 16, 10)
    rows = conform_schema(export.distinct(), "users", {"account_age_days": 0, "is_registered": True, "user_id": made_id})
    marked = constraint_reasons(rows, "users", not_null=("email", "registration_date"), lengths=REGISTRATION_LENGTHS)
    repeated = marked.groupBy(F.col("email").alias("_repeated")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    taken = (marked.select("user_id", "email").join(stored.select("email", F.col("user_id").alias("_holder")), "email")
             .filter(F.col("_holder") != F.col("user_id")).select(F.col("email").alias("_taken")).distinct())
    joined = (marked.join(repeated, marked["email"] == F.col("_repeated"), "left")
              .join(taken, marked["email"] == F.col("_taken"), "left"))
    doubled = F.when(F.coalesce("_repeated", "_taken").isNotNull(), F.array(F.lit("unique:email"))).otherwise(F.array())
    marked = joined.withColumn("reasons", F.array_sort(F.concat("reasons", doubled))).drop("_repeated", "_taken")
    others = [c for c in schemas.columns("users") if c != "user_id"]
    accepted = (marked.filter(F.size("reasons") == 0).groupBy("user_id")
                .agg(F.max_by(F.struct(*others), F.struct("updated_at", "email")).alias("r"))
                .select("user_id", *[F.col(f"r.{c}").alias(c) for c in others]))
    return accepted, marked.filter(F.size("reasons") > 0)


def without_users(rows: DataFrame, table: str, request: DataFrame) -> DataFrame:
    """``rows`` of a table after the deletion of the requested users (distinct ``user_id``).

    Their rows go, or stay without the user id where the schema keeps them.
    """
    if table in schemas.DELETE_CASCADE:
        return rows.join(request, "user_id", "left_anti").select(*rows.columns)
    marked = rows.join(request.select(F.col("user_id").alias("_gone")), F.col("user_id") == F.col("_gone"), "left")
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "user_id" else F.col(c)
                           for c in rows.columns])


DEMOGRAPHIC_ATTRIBUTES = ("age_range", "gender", "income_range", "has_children", "home_ownership", "education",
                          "address_state", "address_zip")


def confidence_gate(df: DataFrame, min_confidence: str = config.MIN_MATCH_CONFIDENCE) -> DataFrame:
    """Mark matches below ``min_confidence`` as excluded and blank their eight attributes."""
    excluded = F.col("match_confidence") < F.lit(min_confidence).cast("decimal(4,3)")
    types = schemas.column_types("demographics")
    cols = []
    for c in df.columns:
        if c == "excluded":
            cols.append(excluded.alias(c))
        elif c in DEMOGRAPHIC_ATTRIBUTES:
            cols.append(F.when(excluded, F.lit(None).cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def incremental_merge(stored: DataFrame, delta: DataFrame, key: str, version: list[str]) -> DataFrame:
    """State-table load: each key keeps its row with the highest ``version`` across stored and new rows.

    One aggregate with a map-side partial step; replaying the same delta changes nothing.
    """
    cols = [c for c in stored.columns if c != key]
    both = stored.select(key, *cols).unionByName(delta.select(key, *cols))
    best = F.max_by(F.struct(*cols), F.struct(*version))
    return both.groupBy(key).agg(best.alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Duplicate elimination over all columns or the given ones."""
    return df.dropDuplicates(columns) if columns else df.distinct()


def refresh_demographics(match_file: DataFrame, users: DataFrame,
                         min_confidence: str = config.MIN_MATCH_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """The monthly match file, gated by confidence and resolved to users, one row per user at most.

    Returns (table, rejected). Low-confidence rows are marked excluded and lose
    their attributes; coded values outside their lists become null. When several
    rows claim one user, the user stays on the row with the highest confidence,
    then the latest match date, then the smallest ``demo_id``.
    """
    required = ("demo_id", "hashed_email", "match_confidence", "match_date", "created_at", "updated_at")
    accepted, rejected = prepare_export(match_file, "demographics", None, not_null=required, domains=False,
                                        lengths=False)
    excluded = F.col("match_confidence") < F.lit(min_confidence).cast("decimal(4,3)")
    cols = []
    for c in schemas.columns("demographics"):
        if c == "excluded":
            cols.append(excluded.alias("excluded"))
        elif c in DEMOGRAPHIC_ATTRIBUTES:
            value = F.col(c)
            allowed = schemas.DOMAINS.get(("demographics", c))
            if allowed:
                value = F.when(value.isin(*allowed), value)
            cols.append(F.when(excluded, F.lit(None).cast(schemas.column_types("demographics")[c]))
                        .otherwise(value).alias(c))
        else:
            cols.append(F.col(c))
    gated = accepted.select(*cols)
    keys = user_email_keys(users).groupBy("email_key").agg(F.min("user_id").alias("_key_user"))
    with_candidate = (gated.join(keys, F.lower(gated["hashed_email"]) == keys["email_key"], "left")
                      .withColumn("_candidate", F.coalesce(F.col("user_id"), F.col("_key_user")))
                      .drop("email_key", "_key_user"))
    winners = (with_candidate.filter(F.col("_candidate").isNotNull()).groupBy("_candidate")
               .agg(F.max_by("demo_id", F.struct("match_confidence", "match_date", -F.col("demo_id")))
                    .alias("_winner")))
    j = with_candidate.join(winners, "_candidate", "left")
    user = F.when(F.col("demo_id") == F.col("_winner"), F.col("_candidate"))
    out = j.select(*[user.alias("user_id") if c == "user_id" else F.col(c) for c in schemas.columns("demographics")])
    return out, rejected


def merge_subscription_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the billing change feed: each subscription takes its latest change.

    The winning change has the latest ``updated_at``, ties to the larger
    ``change_id``; it replaces the stored state unless it is older. Arrival order
    plays no part, and replayed copies change nothing (the maximum of identical
    rows is the same row).
    """
    state = F.struct(*SUBSCRIPTION_STATE, "change_id")
    winners = updates.groupBy("subscription_id").agg(
        F.max_by(state, F.struct("updated_at", "change_id")).alias("w"),
        F.min("updated_at").alias("first_change_at"))
    j = stored.alias("s").join(winners.alias("c"), "subscription_id", "full_outer")
    has_stored = F.col("s.updated_at").isNotNull() | F.col("s.billing_customer_id").isNotNull()
    take = F.col("w").isNotNull() & (~has_stored | (F.col("w.updated_at") >= F.col("s.updated_at")))
    out = []
    for c in schemas.columns("subscriptions"):
        if c == "subscription_id":
            out.append(F.col("subscription_id"))
        elif c in SUBSCRIPTION_STATE:
            out.append(F.when(take, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c == "currency":
            out.append(F.when(has_stored, F.col("s.currency")).otherwise(F.lit("USD")).alias(c))
        elif c == "created_at":
            out.append(F.when(has_stored, F.col("s.created_at")).otherwise(F.col("first_change_at")).alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return j.select(*out)


def latest_subscription_state(updates: DataFrame) -> DataFrame:
    """Latest state of each subscription from its changes alone."""
    cols = [c for c in schemas.columns("subscription_updates") if c not in ("subscription_id", "received_at")]
    best = F.max_by(F.struct(*cols), F.struct("updated_at", "change_id"))
    return (updates.groupBy("subscription_id").agg(best.alias("w"))
            .select("subscription_id", *[F.col(f"w.{c}").alias(c) for c in cols]))


def upsert_push_subscribers(export: DataFrame, users: DataFrame,
                            stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert push opt-ins on ``subscriber_id`` (later ``updated_at`` wins) and resolve external ids.

    Returns (table with ``resolved_user_id``, rejected).
    """
    accepted, rejected = prepare_export(export, "push_subscribers", users)
    cols = schemas.columns("push_subscribers")
    candidates = accepted.select(*cols)
    if stored is not None:
        candidates = candidates.unionByName(stored.select(*cols))
    others = [c for c in cols if c != "subscriber_id"]
    best = F.max_by(F.struct(*others), F.struct("updated_at", "created_at", "external_id", "platform"))
    latest = (candidates.groupBy("subscriber_id").agg(best.alias("r"))
              .select("subscriber_id", *[F.col(f"r.{c}").alias(c) for c in others]))
    return resolve_by_external_id(latest, users).select(*cols, "resolved_user_id"), rejected


def delete_requested(tables: dict[str, DataFrame], request: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply account deletions: drop dependent rows, blank references where rows stay.

    Returns (rewritten tables, per-table counts). ``request`` holds ``user_id``.
    """
    req = request.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_del", F.lit(True))
    out: dict[str, DataFrame] = {}
    counts = []
    for name, df in tables.items():
        cols = df.columns
        if name in schemas.DELETE_CASCADE:
            out[name] = df.join(req.select("user_id"), "user_id", "left_anti").select(*cols)
            marked = df.select("user_id").join(req, "user_id", "left")
            counts.append(marked.agg(F.count(F.lit(1)).alias("rows_before"),
                                     F.count_if(F.col("_del")).alias("rows_removed"),
                                     F.lit(0).cast("bigint").alias("rows_nulled"))
                          .select(F.lit(name).alias("table_name"), "*"))
        elif name in schemas.DELETE_SET_NULL:
            known = df.filter(F.col("user_id").isNotNull()).join(req, "user_id", "left")
            blanked = known.select(*[F.when(F.col("_del"), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c)
                                     if c == "user_id" else F.col(c) for c in cols])
            out[name] = blanked.unionByName(df.filter(F.col("user_id").isNull()))
            marked = df.select("user_id").join(req, "user_id", "left")
            counts.append(marked.agg(F.count(F.lit(1)).alias("rows_before"),
                                     F.lit(0).cast("bigint").alias("rows_removed"),
                                     F.count_if(F.col("_del")).alias("rows_nulled"))
                          .select(F.lit(name).alias("table_name"), "*"))
        else:
            out[name] = df
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    summary = summary.withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))
    return out, summary


def upsert_features(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Insert or update feature rows on ``user_id``; columns the update lacks keep stored values.

    A new user gets nulls in the columns it does not supply. Applying the same
    update twice gives the same table.
    """
    supplied = set(update.columns) - {"user_id"}
    u = update.withColumn("_in_update", F.lit(True))
    j = stored.alias("s").join(u.alias("u"), "user_id", "full_outer")
    in_update = F.coalesce(F.col("u._in_update"), F.lit(False))
    cols: list[Column] = [F.col("user_id")]
    for c in schemas.columns("feature_store")[1:]:
        if c in supplied:
            cols.append(F.when(in_update, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"s.{c}").alias(c))
    return j.select(*cols)


def write_back_column(stored: DataFrame, scores: DataFrame, column: str, as_of: _dt.date | str = config.AS_OF,
                      scale: int = 4) -> DataFrame:
    """Set one model output column from ``scores(user_id, score)`` and stamp ``last_updated``.

    Scores are rounded half up to ``scale`` decimals; users without a score and
    every feature column keep their stored values.
    """
    s = scores.select("user_id", F.col("score").alias("_score"), F.lit(True).alias("_scored"))
    j = stored.join(s, "user_id", "left")
    typ = schemas.column_types("feature_store")[column]
    scored = F.coalesce(F.col("_scored"), F.lit(False))
    cols = []
    for c in schemas.columns("feature_store"):
        if c == column:
            cols.append(F.when(scored, F.round(F.col("_score"), scale).cast(typ)).otherwise(F.col(c)).alias(c))
        elif c == "last_updated":
            cols.append(F.when(scored, as_of_timestamp(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
