"""Versioned (SCD Type 2) dimension built from full snapshots.

Applying full snapshots one after another to a versioned dimension has a
closed form per natural key, which lets the whole history be built in one
set-based plan instead of a loop of merges:

* After any snapshot, the current version's values equal (modulo the
  trimmed, null-safe comparison) that snapshot's values for the key, so
  classifying a key in snapshot *k* against the current version is the same
  as comparing it with its own row in snapshot *k-1*.
* A key absent from snapshot *k-1* (or seen for the first time) is ``new``
  in *k*; a key present in *k-1* and absent from *k* is ``discontinued``.
* A version starts at every ``new`` or ``type2_change`` row and ends at the
  effective date of the snapshot after its last row (closed by a Type 2
  change or by the key disappearing), or stays open.

Only windows partitioned by the natural key are needed (one row per
snapshot per key), plus one small table with a row per snapshot.  The same
functions drive the one-snapshot-at-a-time merge of the nightly job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockbook.functions import values_equal
from stockbook.operators.keys import global_position

NEW, TYPE2, TYPE1, DISCONTINUED, UNCHANGED = "new", "type2_change", "type1_update", "discontinued", "unchanged"

# Change-log spelling of each change class.
LOG_CHANGE_TYPE = {NEW: "insert_initial", TYPE2: "type2_change", TYPE1: "type1_update", DISCONTINUED: "discontinued"}

NOTE_FIRST_LOAD = "first-load bulk insert"
NOTE_NEW = "new SKU"
NOTE_GONE = "SKU disappeared from source"


@dataclass(frozen=True)
class SCD2Config:
    """What to version and how.

    ``type2`` attributes open a new version when they change; ``type1``
    attributes are overwritten on the current version.  Defaults describe
    the product-cost dimension.
    """

    natural_key: str = "sku"
    type2: tuple[str, ...] = ("unit_cost", "supplier_id")
    type1: tuple[str, ...] = ("currency", "uom")
    key_column: str = "cost_key"
    first_load_date: dt.date = dt.date(2000, 1, 1)
    open_end: dt.date = dt.date(9999, 12, 31)
    unknown_key: int = -1
    unknown_values: dict = field(
        default_factory=lambda: {
            "sku": "__UNKNOWN__",
            "unit_cost": 0,
            "supplier_id": "__UNKNOWN__",
            "currency": "NZD",
            "uom": "each",
        }
    )

    @property
    def tracked(self) -> tuple[str, ...]:
        return self.type2 + self.type1


def dimension_schema(source_schema: T.StructType, config: SCD2Config) -> T.StructType:
    types = {f.name: f.dataType for f in source_schema.fields}
    return T.StructType(
        [T.StructField(config.key_column, T.LongType(), False), T.StructField(config.natural_key, T.StringType(), True)]
        + [T.StructField(a, types[a], True) for a in config.tracked]
        + [
            T.StructField("effective_from", T.DateType(), False),
            T.StructField("effective_to", T.DateType(), False),
            T.StructField("is_current", T.BooleanType(), False),
        ]
    )


def unknown_member(spark: SparkSession, source_schema: T.StructType, config: SCD2Config) -> DataFrame:
    """The one-row unknown member: key -1, not current, widest date range."""
    schema = dimension_schema(source_schema, config)
    values = dict(config.unknown_values)
    row = [config.unknown_key, values[config.natural_key]]
    row += [values.get(a) for a in config.tracked]
    row += [config.first_load_date, config.open_end, False]
    df = spark.createDataFrame([tuple(row)], T.StructType([T.StructField(f.name, _loose(f.dataType), True) for f in schema.fields]))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _loose(t: T.DataType) -> T.DataType:
    return T.IntegerType() if isinstance(t, T.DecimalType) else t


def _differ(a: str, prev: str, types: dict) -> Column:
    return ~values_equal(F.col(prev), F.col(a), types[a])


def effective_dates(snapshot_dates: DataFrame, cleaned: DataFrame, batch: str = "snapshot_date") -> DataFrame:
    """Effective date per snapshot: the date of its latest readable
    ``extracted_at`` among cleaned rows, else the snapshot date itself."""
    latest = cleaned.groupBy(batch).agg(F.max("extracted_at").alias("__latest"))
    return (
        snapshot_dates.select(batch)
        .distinct()
        .join(latest, batch, "left")
        .select(batch, F.coalesce(F.to_date("__latest"), F.col(batch)).alias("effective_date"))
    )


def snapshot_sequence(snapshot_dates: DataFrame, cleaned: DataFrame, batch: str = "snapshot_date") -> DataFrame:
    """One row per snapshot in date order: index, effective date, the next
    snapshot's effective date, and whether it is the first load.

    The effective date is the date of the snapshot's latest readable
    ``extracted_at`` among cleaned rows, else the snapshot date.  The first
    load is the earliest snapshot with at least one cleaned row: until then
    the dimension holds only the unknown member.  The table has one row per
    snapshot, so its single ordered window is small.
    """
    per_snapshot = cleaned.groupBy(batch).agg(F.max("extracted_at").alias("__latest"), F.lit(True).alias("__has_rows"))
    eff = (
        snapshot_dates.select(batch)
        .distinct()
        .join(per_snapshot, batch, "left")
        .withColumn("effective_date", F.coalesce(F.to_date("__latest"), F.col(batch)))
    )
    w = Window.orderBy(batch)
    whole = Window.partitionBy()
    seq = (
        eff.withColumn("snap_idx", F.row_number().over(w))
        .withColumn("next_effective", F.lead("effective_date").over(w))
        .withColumn("next_snapshot", F.lead(batch).over(w))
        .withColumn("max_idx", F.max("snap_idx").over(whole))
        .withColumn("first_load_idx", F.min(F.when(F.col("__has_rows"), F.col("snap_idx"))).over(whole))
    )
    return seq.select(
        batch, "snap_idx", "effective_date", "next_effective", "next_snapshot", "max_idx",
        (F.col("snap_idx") == F.col("first_load_idx")).alias("is_first_load"),
    )


def classify_rows(cleaned: DataFrame, sequence: DataFrame, config: SCD2Config, batch: str = "snapshot_date") -> DataFrame:
    """Every cleaned snapshot row with its change class and the values
    the current version held just before it.

    Adds: ``snap_idx``, ``change_class``, ``starts_version``,
    ``prev_t2``/``prev_t1`` (structs of the stored values before, NULL for
    a new key) and the snapshot's effective dates.
    """
    key = config.natural_key
    types = {f.name: f.dataType for f in cleaned.schema.fields}
    w = Window.partitionBy(key).orderBy("snap_idx")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = cleaned.join(F.broadcast(sequence), batch)
    t2 = F.struct(*config.type2)
    t1 = F.struct(*config.type1)
    lagged = rows.withColumn("__prev_idx", F.lag("snap_idx").over(w))
    for a in config.tracked:
        lagged = lagged.withColumn(f"__prev_{a}", F.lag(a).over(w))
    is_new = F.col("__prev_idx").isNull() | (F.col("__prev_idx") != F.col("snap_idx") - 1)
    t2_changed = F.lit(False)
    for a in config.type2:
        t2_changed = t2_changed | _differ(a, f"__prev_{a}", types)
    t1_changed = F.lit(False)
    for a in config.type1:
        t1_changed = t1_changed | _differ(a, f"__prev_{a}", types)
    cls = (
        F.when(is_new, F.lit(NEW))
        .when(t2_changed, F.lit(TYPE2))
        .when(t1_changed, F.lit(TYPE1))
        .otherwise(F.lit(UNCHANGED))
    )
    classed = lagged.withColumn("change_class", cls).withColumn(
        "starts_version", F.col("change_class").isin(NEW, TYPE2)
    ).withColumn("sets_t1", F.col("change_class").isin(NEW, TYPE2, TYPE1))
    classed = classed.withColumn(
        "prev_t2", F.when(~is_new, F.last(F.when(F.col("starts_version"), t2), ignorenulls=True).over(before))
    ).withColumn(
        "prev_t1", F.when(~is_new, F.last(F.when(F.col("sets_t1"), t1), ignorenulls=True).over(before))
    ).withColumn(
        "gone_after", (F.lead("snap_idx").over(w).isNull() | (F.lead("snap_idx").over(w) != F.col("snap_idx") + 1))
        & (F.col("snap_idx") < F.col("max_idx"))
    )
    return classed.drop("__prev_idx", *[f"__prev_{a}" for a in config.tracked])


def build_versions(classed: DataFrame, config: SCD2Config, batch: str = "snapshot_date") -> DataFrame:
    """The versioned dimension (without the unknown member) plus the
    bookkeeping columns the change log needs: ``start_idx``, ``last_idx``,
    ``start_snapshot`` and ``close_snapshot``.

    ``cost_key`` (or the configured key column) counts up from 1 over all
    snapshots: per snapshot, new keys by natural key, then Type 2 versions
    by natural key.
    """
    key = config.natural_key
    w_run = Window.partitionBy(key).orderBy("snap_idx").rowsBetween(Window.unboundedPreceding, 0)
    tagged = classed.withColumn(
        "start_idx", F.max(F.when(F.col("starts_version"), F.col("snap_idx"))).over(w_run)
    )
    t1 = F.struct(*config.type1)
    grouped = tagged.groupBy(key, "start_idx").agg(
        F.min_by(F.struct(*config.type2, "change_class", "effective_date", "is_first_load", F.col(batch).alias("__start_snapshot")), F.col("snap_idx")).alias("__start"),
        F.max_by(t1, F.when(F.col("sets_t1"), F.col("snap_idx"))).alias("__t1"),
        F.max_by(F.struct("next_effective", "next_snapshot"), F.col("snap_idx")).alias("__last"),
        F.max("snap_idx").alias("last_idx"),
    )
    open_end = F.lit(config.open_end)
    closed = F.col("__last.next_effective").isNotNull()
    versions = grouped.select(
        key,
        *[F.col(f"__start.{a}").alias(a) for a in config.type2],
        *[F.col(f"__t1.{a}").alias(a) for a in config.type1],
        F.when(
            (F.col("__start.change_class") == NEW) & F.col("__start.is_first_load"), F.lit(config.first_load_date)
        ).otherwise(F.col("__start.effective_date")).alias("effective_from"),
        F.when(closed, F.col("__last.next_effective")).otherwise(open_end).alias("effective_to"),
        (~closed).alias("is_current"),
        "start_idx",
        "last_idx",
        F.col("__start.__start_snapshot").alias("start_snapshot"),
        F.when(closed, F.col("__last.next_snapshot")).alias("close_snapshot"),
        F.when(F.col("__start.change_class") == NEW, 0).otherwise(1).alias("__class_order"),
    )
    numbered = global_position(versions, ["start_idx", "__class_order", key], config.key_column)
    return numbered.drop("__class_order")


def carry_keys(versions: DataFrame, stored: DataFrame, config: SCD2Config) -> DataFrame:
    """Give rebuilt versions the keys that a stored dimension gave them.

    ``stored`` has ``start_snapshot``, the snapshot that opened each version.
    A further snapshot can split a version or move its ends, but the version
    that now holds the opening snapshot still has its values, so it keeps the
    key and rows that refer to it stay right.  Other versions get keys above
    the highest one, in the order in which the build numbers them.
    """
    key, kc = config.natural_key, config.key_column
    old = stored.where(F.col(kc) != config.unknown_key).select(
        F.col(key).alias("__old_nk"), F.col(kc).alias("__old_key"), F.col("start_snapshot").alias("__opened")
    )
    inside = (F.col("start_snapshot") <= F.col("__opened")) & (F.col("close_snapshot").isNull() | (F.col("__opened") < F.col("close_snapshot")))
    matched = versions.join(old, (F.col(key) == F.col("__old_nk")) & inside, "left").drop("__old_nk", "__opened")
    highest = stored.agg(F.greatest(F.max(kc), F.lit(0)).alias("__highest"))
    new = global_position(matched.where(F.col("__old_key").isNull()), [kc], "__place").crossJoin(F.broadcast(highest))
    new = new.withColumn(kc, (F.col("__highest") + F.col("__place")).cast("long")).select(*versions.columns)
    return matched.where(F.col("__old_key").isNotNull()).withColumn(kc, F.col("__old_key")).select(*versions.columns).unionByName(new)


def detect_changes(classed: DataFrame, sequence: DataFrame, config: SCD2Config, batch: str = "snapshot_date") -> DataFrame:
    """Change class of every key on either side of each snapshot:
    present rows with their class, plus one ``discontinued`` row in the
    snapshot after a key's last consecutive appearance."""
    key = config.natural_key
    present = classed.select(batch, key, "change_class")
    gone = classed.where("gone_after").select(
        F.col("next_snapshot").alias(batch), key, F.lit(DISCONTINUED).alias("change_class")
    )
    return present.unionByName(gone)


def _json(cols: list[str], src: str | None = None) -> Column:
    fields = [F.col(f"{src}.{c}" if src else c).alias(c) for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _render(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.when(c.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), c, F.lit("'")))
    if isinstance(data_type, T.DecimalType):
        return F.coalesce(c.cast(T.DecimalType(38, data_type.scale)).cast("string"), F.lit("None"))
    return F.coalesce(c.cast("string"), F.lit("None"))


def _diff_note(attrs: tuple[str, ...], old: str, new_prefix: str | None, types: dict) -> Column:
    parts = []
    for a in attrs:
        o = F.col(f"{old}.{a}")
        n = F.col(f"{new_prefix}.{a}") if new_prefix else F.col(a)
        parts.append(
            F.when(~values_equal(o, n, types[a]), F.concat(F.lit(f"{a}: "), _render(o, types[a]), F.lit(" → "), _render(n, types[a])))
        )
    return F.concat_ws("; ", *parts)


def change_log(
    classed: DataFrame,
    versions: DataFrame,
    config: SCD2Config,
    batch: str = "snapshot_date",
    logged_at: Column | None = None,
) -> DataFrame:
    """One row per key and snapshot whose class is not ``unchanged``.

    Inserts carry the new key and the new values; Type 2 changes the closed
    and the opened key with all tracked values before and after; Type 1
    updates the same key twice with the Type 1 values; discontinued keys the
    closed key and the values before.  JSON keeps NULLs as ``null``.
    """
    key = config.natural_key
    kc = config.key_column
    types = {f.name: f.dataType for f in classed.schema.fields}
    tracked = list(config.tracked)
    vkeys = versions.select(key, "start_idx", "last_idx", F.col(kc))
    rows = classed.withColumn(
        "__start_idx",
        F.max(F.when(F.col("starts_version"), F.col("snap_idx"))).over(
            Window.partitionBy(key).orderBy("snap_idx").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    # Key of the version holding this row, and of the one before a change.
    rows = rows.join(
        vkeys.select(key, F.col("start_idx").alias("__start_idx"), F.col(kc).alias("__key"), F.col("last_idx").alias("__last")),
        [key, "__start_idx"],
    )
    prev_version = vkeys.select(key, F.col("last_idx").alias("__prev_last"), F.col(kc).alias("__prev_key"))
    rows = rows.withColumn("__prev_last", F.col("snap_idx") - 1).join(prev_version, [key, "__prev_last"], "left")
    prev_all = F.struct(*[F.col(f"prev_t2.{a}").alias(a) for a in config.type2], *[F.col(f"prev_t1.{a}").alias(a) for a in config.type1])
    cur_all = F.struct(*tracked)
    cls = F.col("change_class")
    changed = rows.where(cls.isin(NEW, TYPE2, TYPE1)).select(
        batch,
        key,
        F.when(cls == NEW, F.lit(LOG_CHANGE_TYPE[NEW])).when(cls == TYPE2, F.lit(LOG_CHANGE_TYPE[TYPE2])).otherwise(F.lit(LOG_CHANGE_TYPE[TYPE1])).alias("change_type"),
        F.when(cls == TYPE2, F.col("__prev_key")).when(cls == TYPE1, F.col("__key")).cast("long").alias("closed_cost_key"),
        F.col("__key").cast("long").alias("new_cost_key"),
        F.when(cls == TYPE2, F.to_json(prev_all, {"ignoreNullFields": "false"}))
        .when(cls == TYPE1, _json(list(config.type1), "prev_t1"))
        .alias("old_attributes"),
        F.when(cls == TYPE1, _json(list(config.type1))).otherwise(F.to_json(cur_all, {"ignoreNullFields": "false"})).alias("new_attributes"),
        F.when(cls == NEW, F.when(F.col("is_first_load"), F.lit(NOTE_FIRST_LOAD)).otherwise(F.lit(NOTE_NEW)))
        .when(cls == TYPE2, _diff_note(config.type2, "prev_t2", None, types))
        .otherwise(_diff_note(config.type1, "prev_t1", None, types))
        .alias("notes"),
    )
    # Discontinued: the key's final version closes at the next snapshot.
    last_values = versions.select(key, "last_idx", F.col(kc).alias("__key"), *tracked)
    gone = classed.where("gone_after").select(key, F.col("snap_idx").alias("last_idx"), F.col("next_snapshot").alias(batch))
    discontinued = gone.join(last_values, [key, "last_idx"]).select(
        batch,
        key,
        F.lit(LOG_CHANGE_TYPE[DISCONTINUED]).alias("change_type"),
        F.col("__key").cast("long").alias("closed_cost_key"),
        F.lit(None).cast("long").alias("new_cost_key"),
        F.to_json(F.struct(*tracked), {"ignoreNullFields": "false"}).alias("old_attributes"),
        F.lit(None).cast("string").alias("new_attributes"),
        F.lit(NOTE_GONE).alias("notes"),
    )
    log = changed.unionByName(discontinued)
    stamp = logged_at if logged_at is not None else F.to_timestamp_ntz(F.col(batch).cast("string"))
    return log.withColumn("logged_at", stamp)


def merge_counts(changes: DataFrame, snapshot_dates: DataFrame, batch: str = "snapshot_date") -> DataFrame:
    """Outcome counts per snapshot; every snapshot gets a row."""
    cls = F.col("change_class")
    counts = changes.groupBy(batch).agg(
        F.count_if(cls == NEW).alias("inserted_new"),
        F.count_if(cls == TYPE2).alias("closed"),
        F.count_if(cls == TYPE1).alias("updated_t1"),
        F.count_if(cls == DISCONTINUED).alias("discontinued"),
        F.count_if(cls == UNCHANGED).alias("unchanged"),
    )
    out = snapshot_dates.select(batch).distinct().join(counts, batch, "left").na.fill(
        0, ["inserted_new", "closed", "updated_t1", "discontinued", "unchanged"]
    )
    return out.select(
        batch,
        F.col("inserted_new").cast("long").alias("inserted_new"),
        F.col("closed").cast("long").alias("closed"),
        F.col("closed").cast("long").alias("opened"),
        F.col("updated_t1").cast("long").alias("updated_t1"),
        F.col("discontinued").cast("long").alias("discontinued"),
        F.col("unchanged").cast("long").alias("unchanged"),
        (F.col("inserted_new") + F.col("closed") + F.col("updated_t1") + F.col("discontinued")).cast("long").alias("audit_logged"),
    )


def current_rows(dimension: DataFrame, config: SCD2Config = SCD2Config()) -> DataFrame:
    """Current versions, without the unknown member."""
    return dimension.where(F.col("is_current") & (F.col(config.key_column) != config.unknown_key))


def invariant_violations(dimension: DataFrame, config: SCD2Config = SCD2Config()) -> DataFrame:
    """Broken invariants of a versioned dimension, one row per violation.

    ``range`` (from >= to), ``current_not_open``, ``two_current`` (one row
    per key), ``overlap`` (the later-starting of two intersecting versions,
    found with a running maximum of earlier ends), ``no_unknown_member``.
    """
    key, kc = config.natural_key, config.key_column
    spark = dimension.sparkSession
    range_bad = dimension.where(F.col("effective_from") >= F.col("effective_to")).select(
        F.lit("range").alias("rule"), key, F.col(kc).cast("long").alias(kc)
    )
    not_open = dimension.where(F.col("is_current") & (F.col("effective_to") != F.lit(config.open_end))).select(
        F.lit("current_not_open").alias("rule"), key, F.col(kc).cast("long").alias(kc)
    )
    two = (
        dimension.where("is_current")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.lit("two_current").alias("rule"), key, F.lit(None).cast("long").alias(kc))
    )
    w = Window.partitionBy(key).orderBy("effective_from", kc).rowsBetween(Window.unboundedPreceding, -1)
    overlap = (
        dimension.withColumn("__prior_end", F.max("effective_to").over(w))
        .where(F.col("__prior_end") > F.col("effective_from"))
        .select(F.lit("overlap").alias("rule"), key, F.col(kc).cast("long").alias(kc))
    )
    has_unknown = dimension.where(F.col(kc) == config.unknown_key).agg(F.count(F.lit(1)).alias("n"))
    missing = has_unknown.where("n = 0").select(
        F.lit("no_unknown_member").alias("rule"), F.lit(None).cast("string").alias(key), F.lit(None).cast("long").alias(kc)
    )
    return range_bad.unionByName(not_open).unionByName(two).unionByName(overlap).unionByName(missing)


@dataclass
class VersionedHistory:
    """Everything one build of the versioned dimension produces."""

    sequence: DataFrame
    classed: DataFrame
    versions: DataFrame
    dimension: DataFrame
    changes: DataFrame
    log: DataFrame
    counts: DataFrame


def build_history(
    cleaned: DataFrame,
    snapshot_dates: DataFrame,
    config: SCD2Config = SCD2Config(),
    batch: str = "snapshot_date",
    logged_at: Column | None = None,
    persist: bool = False,
    stored: DataFrame | None = None,
) -> VersionedHistory:
    """Apply every snapshot in date order, in one plan.

    The versions depend on the snapshots alone, not on the order in which
    they arrived: to merge one that comes late, build over all of them and
    pass the dimension as ``stored`` to keep its keys (see `carry_keys`).

    ``cleaned`` holds the cleaned rows of all snapshots (one per key and
    snapshot); ``snapshot_dates`` lists every snapshot that arrived, even
    one that cleaned to nothing (all its keys are then discontinued).
    With ``persist`` the classified rows and the versions (one row per key
    and snapshot at most) are kept in executor storage, since the
    dimension, the log, the counts and the fact loads all read them.
    """
    spark = cleaned.sparkSession
    sequence = snapshot_sequence(snapshot_dates, cleaned, batch)
    if persist:
        sequence = sequence.persist(StorageLevel.MEMORY_AND_DISK)
    classed = classify_rows(cleaned, sequence, config, batch)
    if persist:
        classed = classed.persist(StorageLevel.MEMORY_AND_DISK)
    versions = build_versions(classed, config, batch)
    if stored is not None:
        versions = carry_keys(versions, stored, config)
    if persist:
        versions = versions.persist(StorageLevel.MEMORY_AND_DISK)
    tracked = list(config.tracked)
    dim_cols = [config.key_column, config.natural_key, *tracked, "effective_from", "effective_to", "is_current"]
    unknown = unknown_member(spark, cleaned.schema, config)
    dimension = unknown.unionByName(versions.select(*dim_cols))
    changes = detect_changes(classed, sequence, config, batch)
    log = change_log(classed, versions, config, batch, logged_at)
    counts = merge_counts(changes, snapshot_dates, batch)
    return VersionedHistory(sequence, classed, versions, dimension, changes, log, counts)


@dataclass
class MergeResult:
    """One snapshot merged into a stored dimension."""

    dimension: DataFrame
    log: DataFrame
    counts: DataFrame
    violations: DataFrame


def merge_snapshot(
    dimension: DataFrame,
    snapshot: DataFrame,
    snapshot_date: dt.date,
    config: SCD2Config = SCD2Config(),
    effective_date: dt.date | None = None,
    logged_at: dt.datetime | None = None,
) -> MergeResult:
    """Merge one cleaned full snapshot into a stored versioned dimension.

    The incremental form of :func:`build_history`, for a nightly run: one
    full outer join of the current versions with the snapshot classifies
    each key; Type 2 changes and disappeared keys close their version on
    the effective date, new keys and Type 2 changes open versions with keys
    above the current maximum (new keys first, then Type 2, each by natural
    key), Type 1 changes overwrite the current version.  Before the first
    load (only the unknown member stored) new versions start at
    ``first_load_date``.  ``violations`` lists versions that would close on
    or before their start; the caller must not publish when it has rows.
    """
    key, kc = config.natural_key, config.key_column
    types = {f.name: f.dataType for f in snapshot.schema.fields}
    tracked = list(config.tracked)
    if effective_date is None:
        latest = snapshot.agg(F.max("extracted_at").alias("m")).first().m
        effective_date = latest.date() if latest else snapshot_date
    eff = F.lit(effective_date)
    stored = dimension.where(F.col(kc) != config.unknown_key)
    first_load = stored.limit(1).count() == 0
    current = stored.where("is_current")
    cur = current.select(key, *[F.col(c).alias(f"__c_{c}") for c in [kc, *tracked, "effective_from"]], F.lit(True).alias("__in_cur"))
    src = snapshot.select(key, *tracked, F.lit(True).alias("__in_src"))
    j = cur.join(src, key, "full_outer")
    t2 = F.lit(False)
    for a in config.type2:
        t2 = t2 | ~values_equal(F.col(f"__c_{a}"), F.col(a), types[a])
    t1 = F.lit(False)
    for a in config.type1:
        t1 = t1 | ~values_equal(F.col(f"__c_{a}"), F.col(a), types[a])
    in_cur, in_src = F.col("__in_cur").isNotNull(), F.col("__in_src").isNotNull()
    cls = (
        F.when(~in_cur, F.lit(NEW)).when(~in_src, F.lit(DISCONTINUED)).when(t2, F.lit(TYPE2)).when(t1, F.lit(TYPE1)).otherwise(F.lit(UNCHANGED))
    )
    classed = j.withColumn("change_class", cls)
    opened = classed.where(F.col("change_class").isin(NEW, TYPE2)).withColumn(
        "__order", F.when(F.col("change_class") == NEW, 0).otherwise(1)
    )
    base = dimension.agg(F.coalesce(F.max(kc), F.lit(0)).alias("__base"))
    numbered = global_position(opened, ["__order", key], "__pos").crossJoin(F.broadcast(base))
    numbered = numbered.withColumn("__new_key", (F.greatest(F.col("__base"), F.lit(0)) + F.col("__pos")).cast("long"))
    start = F.lit(config.first_load_date) if first_load else eff
    new_rows = numbered.select(
        F.col("__new_key").alias(kc), key, *tracked, start.alias("effective_from"), F.lit(config.open_end).alias("effective_to"), F.lit(True).alias("is_current")
    )
    closing = F.col("change_class").isin(TYPE2, DISCONTINUED)
    updated_current = classed.where(in_cur).select(
        F.col(f"__c_{kc}").alias(kc),
        key,
        *[F.col(f"__c_{a}").alias(a) for a in config.type2],
        *[F.when(F.col("change_class") == TYPE1, F.col(a)).otherwise(F.col(f"__c_{a}")).alias(a) for a in config.type1],
        F.col("__c_effective_from").alias("effective_from"),
        F.when(closing, eff).otherwise(F.lit(config.open_end)).alias("effective_to"),
        (~closing).alias("is_current"),
    )
    untouched = dimension.where(~F.col("is_current") | (F.col(kc) == config.unknown_key))
    new_dimension = untouched.unionByName(updated_current).unionByName(new_rows)
    violations = updated_current.where(F.col("effective_from") >= F.col("effective_to")).select(key, kc)

    cur_all = F.to_json(F.struct(*[F.col(a) for a in tracked]), {"ignoreNullFields": "false"})
    old_all = F.to_json(F.struct(*[F.col(f"__c_{a}").alias(a) for a in tracked]), {"ignoreNullFields": "false"})
    old_t1 = F.to_json(F.struct(*[F.col(f"__c_{a}").alias(a) for a in config.type1]), {"ignoreNullFields": "false"})
    new_t1 = F.to_json(F.struct(*[F.col(a) for a in config.type1]), {"ignoreNullFields": "false"})

    def note(attrs):
        parts = [
            F.when(~values_equal(F.col(f"__c_{a}"), F.col(a), types[a]), F.concat(F.lit(f"{a}: "), _render(F.col(f"__c_{a}"), types[a]), F.lit(" → "), _render(F.col(a), types[a])))
            for a in attrs
        ]
        return F.concat_ws("; ", *parts)

    keyed = classed.join(numbered.select(key, "__new_key"), key, "left")
    c = F.col("change_class")
    log = keyed.where(c != UNCHANGED).select(
        F.lit(snapshot_date).alias("snapshot_date"),
        key,
        F.when(c == NEW, LOG_CHANGE_TYPE[NEW]).when(c == TYPE2, LOG_CHANGE_TYPE[TYPE2]).when(c == TYPE1, LOG_CHANGE_TYPE[TYPE1]).otherwise(LOG_CHANGE_TYPE[DISCONTINUED]).alias("change_type"),
        F.when(c == NEW, F.lit(None)).otherwise(F.col(f"__c_{kc}")).cast("long").alias("closed_cost_key"),
        F.when(c.isin(NEW, TYPE2), F.col("__new_key")).when(c == TYPE1, F.col(f"__c_{kc}")).cast("long").alias("new_cost_key"),
        F.when(c.isin(TYPE2, DISCONTINUED), old_all).when(c == TYPE1, old_t1).alias("old_attributes"),
        F.when(c.isin(NEW, TYPE2), cur_all).when(c == TYPE1, new_t1).alias("new_attributes"),
        F.when(c == NEW, F.lit(NOTE_FIRST_LOAD if first_load else NOTE_NEW))
        .when(c == TYPE2, note(config.type2))
        .when(c == TYPE1, note(config.type1))
        .otherwise(F.lit(NOTE_GONE))
        .alias("notes"),
        F.lit(logged_at or dt.datetime.now()).cast("timestamp_ntz").alias("logged_at"),
    )
    counts = classed.agg(
        F.count_if(c == NEW).cast("long").alias("inserted_new"),
        F.count_if(c == TYPE2).cast("long").alias("closed"),
        F.count_if(c == TYPE2).cast("long").alias("opened"),
        F.count_if(c == TYPE1).cast("long").alias("updated_t1"),
        F.count_if(c == DISCONTINUED).cast("long").alias("discontinued"),
        F.count_if(c == UNCHANGED).cast("long").alias("unchanged"),
        F.count_if(c != UNCHANGED).cast("long").alias("audit_logged"),
    ).select(F.lit(snapshot_date).alias("snapshot_date"), "*")
    return MergeResult(new_dimension, log, counts, violations)
