"""Row-level cleaning steps that record the first failing reason.

A table being cleaned carries a ``_reason`` column: NULL while the row is still
accepted, else the first rule it failed. Steps run in a fixed order and only
look at rows that are still accepted, so the first failure names the reason.
Splitting on ``_reason`` afterwards gives the accepted table and the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.records import key_text

REASON = "_reason"
DEDUP_KEY = "_dedup_key"


def _alive() -> Column:
    return F.col(REASON).isNull()


def start(df: DataFrame) -> DataFrame:
    """Mark every row as accepted so far."""
    return df.withColumn(REASON, F.lit(None).cast("string")).withColumn(DEDUP_KEY, F.lit(None).cast("string"))


def reject_when(df: DataFrame, fails: Column, reason: str) -> DataFrame:
    """Reject still-accepted rows for which ``fails`` is true (NULL counts as false)."""
    hit = _alive() & F.coalesce(fails, F.lit(False))
    return df.withColumn(REASON, F.when(hit, F.lit(reason)).otherwise(F.col(REASON)))


def _latest_first(col: Column) -> list[Column]:
    """Sort keys that put the latest instant first and NULL last, under ``min``."""
    return [col.isNull(), -F.unix_micros(col)]


def dedup(
    df: DataFrame,
    keys: list[str],
    label: str,
    time_col: str | None = None,
    row_id: str = "raw_record_id",
) -> DataFrame:
    """Keep one accepted row per key value and reject the rest as ``duplicate_<label>``.

    The winner has the latest ``time_col`` (NULLs last), then the latest Bronze
    ingestion, then the smallest source_file, then the largest
    source_row_number. NULL key parts compare equal, so NULL keys form a group.

    Winners are found with a grouped ``min`` over a sort struct, which Spark
    combines map-side; the flag is then joined back on the unique row id. A key
    holding a large share of rows (a NULL key, a replayed record) therefore
    never lands in a single task, as it would in a window partitioned by key.
    Also records ``_dedup_key`` (key as text) for the reject ledger.
    """
    order = []
    if time_col is not None:
        order += _latest_first(F.col(time_col))
    order += _latest_first(F.col("bronze_ingested_at_utc"))
    order += [F.col("source_file"), -F.col("source_row_number")]
    sort_key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)], F.col(row_id).alias("id"))
    winners = (
        df.filter(_alive())
        .groupBy(*keys)
        .agg(F.min(sort_key)["id"].alias("_winner_id"))
        .select("_winner_id")
    )
    marked = df.join(winners, df[row_id] == winners["_winner_id"], "left")
    lost = _alive() & F.col("_winner_id").isNull()
    return (
        marked.withColumn(DEDUP_KEY, F.when(lost, key_text([F.col(k) for k in keys])).otherwise(F.col(DEDUP_KEY)))
        .withColumn(REASON, F.when(lost, F.lit(f"duplicate_{label}")).otherwise(F.col(REASON)))
        .drop("_winner_id")
    )


def _key_hash(keys: list[str]) -> Column:
    return F.xxhash64(*[F.col(k) for k in keys])


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hashes of the keys that more than one row has (and the few that share a hash by chance)."""
    return df.groupBy(_key_hash(keys).alias("_repeated")).count().where("count > 1").select("_repeated")


def dedup_repeated(df: DataFrame, keys: list[str], label: str, time_col: str | None, repeated: DataFrame) -> DataFrame:
    """``dedup``, with only rows of ``repeated_keys`` compared; a row that is alone with its key stays as it is.

    With ``repeated`` stored, Spark knows its size: where few keys are repeated, it is
    broadcast and all other rows are never shuffled.
    """
    same = _key_hash(keys) == F.col("_repeated")
    alone = df.join(repeated, same, "left_anti")
    return alone.unionByName(dedup(df.join(repeated, same, "left_semi"), keys, label, time_col))


def unknown_values(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Distinct values of ``column`` that are not among ``parent_keys``."""
    values = df.select(F.col(column).alias("_unknown")).where("_unknown is not null").distinct()
    return values.join(parent_keys.toDF("_parent_key"), F.col("_unknown") == F.col("_parent_key"), "left_anti")


def check_reference(
    df: DataFrame,
    column: str,
    parent_keys: DataFrame,
    reason: str,
    mode: str = "required",
    row_id: str = "raw_record_id",
    unknown: DataFrame | None = None,
) -> DataFrame:
    """Reject accepted rows whose ``column`` is not an accepted parent key.

    ``parent_keys`` has one column holding the parent's distinct accepted keys.
    mode ``required``: NULL fails. ``optional``: NULL passes. ``store_prefix``:
    only values starting with 'STORE-' are checked.
    Where the values that no parent has (``unknown_values``) are stored and given as
    ``unknown``, rows are looked up among these: Spark knows their size, few are
    broadcast, and the rows are not shuffled, however many parents there are. A left join yields a
    marker, so rows already rejected pass through unchanged and the rule order is
    kept. Where there are many, a hot foreign key is split by adaptive skew-join
    handling, and rows with a NULL key are spread by their ``row_id``, so they don't
    meet in one partition.
    """
    key = F.coalesce(F.col(column), F.concat(F.lit("\0"), F.col(row_id))) if row_id in df.columns else F.col(column)
    looked_up = (parent_keys if unknown is None else unknown).toDF("_match")
    joined = df.join(looked_up, key == F.col("_match"), "left")
    missing = F.col("_match").isNull() if unknown is None else F.col(column).isNull() | F.col("_match").isNotNull()
    if mode == "optional":
        missing = F.col(column).isNotNull() & missing
    elif mode == "store_prefix":
        missing = F.coalesce(F.col(column).startswith("STORE-"), F.lit(False)) & missing
    elif mode != "required":
        raise ValueError(f"unknown reference mode {mode!r}")
    return reject_when(joined, missing, reason).drop("_match")


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(_alive())


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(~_alive())
