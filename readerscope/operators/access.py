"""Data access requests: all that the tables hold about some readers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope.operators.features import hash_email

# All digits of a second, so that reading a date back gives the stored one.
_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def rows_about(readers: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(user_id, table_name, record_key, payload) for each stored row about one of ``readers`` (user_id).

    A row is about the user that it names. Where it names none, a web event is about the users of its browser, an email profile about
    those with its address and a demographic match about those with its hashed address. ``record_key`` is the row's
    first column, ``payload`` all of it as JSON; repeated rows count once.
    """
    readers = readers.select("user_id").dropna().distinct()
    email = tables["users"].join(readers, "user_id").select("user_id", "email")
    # Per table: what a row without a user is known by, and whose that is.
    indirect = {
        "web_events": (F.col("row.user_pseudo_id"), tables["identity_bridge"].join(readers, "user_id").select("user_id", F.col("user_pseudo_id").alias("known_by"))),
        "newsletter": (F.lower(F.trim("row.email")), email.select("user_id", F.lower(F.trim("email")).alias("known_by"))),
        "demographics": (F.lower("row.hashed_email"), email.select("user_id", hash_email(F.col("email")).alias("known_by"))),
    }
    found = []
    for name, table in tables.items():
        rows = table.select(F.struct(*table.columns).alias("row"), F.col("user_id").alias("named"))
        about = rows.join(readers, F.col("named") == F.col("user_id")).select("user_id", "row")
        if name in indirect:
            key, owners = indirect[name]
            about = about.unionByName(rows.filter("named is null").withColumn("key", key)
                                      .join(owners.distinct(), F.col("key") == F.col("known_by")).select("user_id", "row"))
        found.append(about.select("user_id", F.lit(name).alias("table_name"), F.col(f"row.{table.columns[0]}").cast("string").alias("record_key"),
                                  F.to_json("row", _JSON).alias("payload")).distinct())
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
