"""The eight typed model tables of the email-marketing warehouse.

Each table is declared once, as data: a root object inside the payload, a
content-key column and an ordered list of ``(column, kind, field path)``.
The same declaration drives the full build, the incremental refresh and the
tests, so column lists are never repeated by hand.

Facts (``campaign_fact``, ``email_activity``) keep one row per raw record and
are keyed by the content key of the whole envelope; building them is a scan
and a projection with no shuffle. Dimensions keep one row per distinct
content key of their object; the only shuffle is one hash aggregate on that
bigint key, with map-side partial aggregation, so a hot object (say
``{"enabled": false}`` on a third of all rows) collapses before the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.functions import json as J
from inboxlake.runtime import new_run_dir, table_path
from inboxlake.sources.sync import read_sync
from inboxlake.sources.tables import replace_table, stored


def _time_or_blank(v: Column, *keys: str, strict: bool = True) -> Column:
    """A timestamp; empty text gives NULL."""
    return F.when(J.as_string(v, *keys, strict=strict) != "", J.as_timestamp(v, *keys, strict=strict))


_CASTS = {
    "time_or_blank": _time_or_blank,
    "string": J.as_string,
    "int": J.as_int,
    "float": J.as_float,
    "boolean": J.as_boolean,
    "timestamp": J.as_timestamp,
}

_SPARK_TYPES = {
    "string": "string", "int": "bigint", "float": "double", "boolean": "boolean",
    "timestamp": "timestamp_ntz", "time_or_blank": "timestamp_ntz", "key": "bigint",
}


@dataclass(frozen=True)
class ModelColumn:
    name: str
    kind: str  # string, int, float, boolean, timestamp, time_or_blank or key (content key of an object)
    path: tuple[str, ...]


def _c(name: str, kind: str, path: str | None = None) -> ModelColumn:
    return ModelColumn(name, kind, tuple((path or name).split(".")))


@dataclass(frozen=True)
class Model:
    name: str
    source: str  # sync table it reads
    key: str  # name of the content-key column, always first
    root: tuple[str, ...] = ()  # object inside the payload; () is the payload itself
    dimension: bool = False  # dimensions keep one row per distinct key
    columns: tuple[ModelColumn, ...] = field(default_factory=tuple)
    mark: str | None = None  # high-water-mark column of an incremental refresh

    @property
    def column_names(self) -> list[str]:
        return [self.key] + [c.name for c in self.columns]

    def ddl(self) -> str:
        parts = [f"{self.key} bigint"] + [f"{c.name} {_SPARK_TYPES[c.kind]}" for c in self.columns]
        return ", ".join(parts)


CAMPAIGN_FACT = Model(
    name="campaign_fact", source="campaign_sync", key="created_campaign_id", mark="create_time",
    columns=(
        _c("campaign_archive_url", "string", "archive_url"),
        _c("content_type", "string"),
        _c("create_time", "timestamp"),
        _c("delivery_status_id", "key", "delivery_status"),
        _c("emails_sent", "int"),
        _c("campaign_id", "string", "id"),
        _c("campaign_long_archive_url", "string", "long_archive_url"),
        _c("needs_block_refresh", "boolean"),
        _c("recipients_id", "key", "recipients"),
        _c("report_summary_id", "key", "report_summary"),
        _c("resendable", "int"),
        _c("send_time", "timestamp"),
        _c("settings_id", "key", "settings"),
        _c("campaign_status", "string", "status"),
        _c("tracking_id", "key", "tracking"),
        _c("campaign_type", "string", "type"),
        _c("web_id", "int"),
    ),
)

CAMPAIGN_DELIVERY_STATUS = Model(
    name="campaign_delivery_status", source="campaign_sync", key="delivery_status_id",
    root=("delivery_status",), dimension=True,
    columns=(
        _c("can_cancel", "boolean"),
        _c("emails_canceled", "int"),
        _c("emails_sent", "int"),
        _c("enabled", "boolean"),
        _c("status", "string"),
    ),
)

CAMPAIGN_RECIPIENTS = Model(
    name="campaign_recipients", source="campaign_sync", key="recipients_id",
    root=("recipients",), dimension=True,
    columns=(
        _c("list_id", "string"),
        _c("list_is_active", "boolean"),
        _c("list_name", "string"),
        _c("recipient_count", "int"),
    ),
)

CAMPAIGN_REPORTS = Model(
    name="campaign_reports", source="campaign_sync", key="report_summary_id",
    root=("report_summary",), dimension=True,
    columns=(
        _c("click_rate", "float"),
        _c("clicks", "int"),
        _c("ecommerce_id", "key", "ecommerce"),
        _c("open_rate", "float"),
        _c("opens", "int"),
        _c("subscriber_clicks", "int"),
        _c("unique_opens", "int"),
    ),
)

CAMPAIGN_REPORTS_ECOMMERCE = Model(
    name="campaign_reports_ecommerce", source="campaign_sync", key="ecommerce_id",
    root=("report_summary", "ecommerce"), dimension=True,
    columns=(
        _c("total_orders", "int"),
        _c("total_revenue", "int"),
        _c("total_spent", "int"),
    ),
)

CAMPAIGN_SETTINGS = Model(
    name="campaign_settings", source="campaign_sync", key="settings_id",
    root=("settings",), dimension=True,
    columns=(
        _c("authenticate", "boolean"),
        _c("auto_footer", "boolean"),
        _c("auto_tweet", "boolean"),
        _c("drag_and_drop", "boolean"),
        _c("fb_comments", "boolean"),
        _c("from_name", "string"),
        _c("inline_css", "boolean"),
        _c("preview_text", "string"),
        _c("reply_to", "string"),
        _c("subject_line", "string"),
        _c("template_id", "int"),
        _c("timewarp", "boolean"),
        _c("title", "string"),
        _c("use_conversation", "boolean"),
    ),
)

CAMPAIGN_TRACKING = Model(
    name="campaign_tracking", source="campaign_sync", key="tracking_id",
    root=("tracking",), dimension=True,
    columns=(
        _c("ecomm360", "boolean"),
        _c("goal_tracking", "boolean"),
        _c("html_clicks", "boolean"),
        _c("opens", "boolean"),
        _c("text_clicks", "boolean"),
    ),
)

EMAIL_ACTIVITY = Model(
    name="email_activity", source="activity_sync", key="created_email_id", mark="email_timestamp",
    columns=(
        _c("action", "string"),
        _c("campaign_id", "string"),
        _c("email_address", "string"),
        _c("email_id", "string"),
        _c("email_ip", "string", "ip"),
        _c("list_id", "string"),
        _c("list_is_active", "boolean"),
        _c("email_timestamp", "timestamp", "timestamp"),
        _c("email_url", "string", "url"),
    ),
)

CAMPAIGN_DIMENSIONS = (
    CAMPAIGN_DELIVERY_STATUS,
    CAMPAIGN_RECIPIENTS,
    CAMPAIGN_REPORTS,
    CAMPAIGN_REPORTS_ECOMMERCE,
    CAMPAIGN_SETTINGS,
    CAMPAIGN_TRACKING,
)
CAMPAIGN_MODELS = (CAMPAIGN_FACT,) + CAMPAIGN_DIMENSIONS
ALL_MODELS = CAMPAIGN_MODELS + (EMAIL_ACTIVITY,)
MODELS = {m.name: m for m in ALL_MODELS}


def named_model_columns(model: Model, doc: Column, payload: Column,
                        strict: bool = True) -> list[tuple[str, Column]]:
    """``(name, expression)`` of every column of one model, in declared order."""
    if model.dimension:
        root = J.get(payload, *model.root)
        key = J.content_key(root)
    else:
        root = payload
        key = J.content_key(doc)
    out = [(model.key, key)]
    for col in model.columns:
        if col.kind == "key":
            value = J.content_key(J.get(root, *col.path))
        else:
            value = _CASTS[col.kind](root, *col.path, strict=strict)
        out.append((col.name, value))
    return out


def model_columns(model: Model, doc: Column, payload: Column, strict: bool = True) -> list[Column]:
    """Typed columns of one model, in declared order, from a parsed envelope."""
    return [c.alias(n) for n, c in named_model_columns(model, doc, payload, strict)]


def distinct_by_key(df: DataFrame, model: Model, per: str | None = None) -> DataFrame:
    """One row per content key (per key and ``per`` value, when given).

    Rows that share a key share their content, but may write a number in two ways.
    Equal rows collapse in a hash aggregate first, so only distinct ones are sorted to
    pick one per key.
    """
    attrs = [F.first(c.name).alias(c.name) for c in model.columns]
    keys = [model.key] + ([per] if per else [])
    return df.distinct().groupBy(*keys).agg(*attrs).select(*model.column_names)


def build_model(parsed: DataFrame, model: Model, strict: bool = True) -> DataFrame:
    """A model table from raw rows parsed by :func:`inboxlake.sources.sync.with_envelope`."""
    typed = parsed.select(*model_columns(model, F.col("doc"), F.col("payload"), strict))
    return distinct_by_key(typed, model) if model.dimension else typed


def campaign_wide(parsed: DataFrame, strict: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Every column of the seven campaign tables in one projection, named ``<table>__<column>``.

    Materialising this once lets a full build or a refresh parse the raw JSON
    a single time and derive all seven tables from typed columns.
    """
    cols = [c.alias(f"{model.name}__{name}")
            for model in CAMPAIGN_MODELS
            for name, c in named_model_columns(model, F.col("doc"), F.col("payload"), strict)]
    return parsed.select(*cols, *(extra or []))


def model_from_wide(wide: DataFrame, model: Model, per: str | None = None) -> DataFrame:
    """One model table from the wide projection; ``per`` keeps dimensions distinct per unit."""
    typed = wide.select(*[F.col(f"{model.name}__{n}").alias(n) for n in model.column_names],
                        *([per] if per else []))
    if model.dimension:
        return distinct_by_key(typed, model, per)
    return typed.select(*model.column_names)


# Jobs over a folder of sync tables -------------------------------------------------


def _build_one(spark: SparkSession, source_dir: str, model: Model,
               target_root: str | None) -> DataFrame:
    parsed = read_sync(spark, source_dir, model.source)
    root = target_root or new_run_dir(spark, "models")
    path = table_path(root, model.name)
    replace_table(build_model(parsed, model), path)
    return spark.read.parquet(path)


def campaign_fact(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Typed campaign fact: one row per raw campaign record, with keys of its five child objects."""
    return _build_one(spark, source_dir, CAMPAIGN_FACT, target_root)


def campaign_delivery_status(spark: SparkSession, source_dir: str,
                             target_root: str | None = None) -> DataFrame:
    """Dimension of distinct delivery states."""
    return _build_one(spark, source_dir, CAMPAIGN_DELIVERY_STATUS, target_root)


def campaign_recipients(spark: SparkSession, source_dir: str,
                        target_root: str | None = None) -> DataFrame:
    """Dimension of distinct audiences campaigns were sent to, with list and size."""
    return _build_one(spark, source_dir, CAMPAIGN_RECIPIENTS, target_root)


def campaign_reports(spark: SparkSession, source_dir: str,
                     target_root: str | None = None) -> DataFrame:
    """Dimension of distinct reported open and click figures."""
    return _build_one(spark, source_dir, CAMPAIGN_REPORTS, target_root)


def campaign_reports_ecommerce(spark: SparkSession, source_dir: str,
                               target_root: str | None = None) -> DataFrame:
    """Second-level dimension of ecommerce figures; money is cast to whole numbers."""
    return _build_one(spark, source_dir, CAMPAIGN_REPORTS_ECOMMERCE, target_root)


def campaign_settings(spark: SparkSession, source_dir: str,
                      target_root: str | None = None) -> DataFrame:
    """Dimension of distinct sender and content settings."""
    return _build_one(spark, source_dir, CAMPAIGN_SETTINGS, target_root)


def campaign_tracking(spark: SparkSession, source_dir: str,
                      target_root: str | None = None) -> DataFrame:
    """Dimension of distinct tracking flag sets."""
    return _build_one(spark, source_dir, CAMPAIGN_TRACKING, target_root)


def email_activity(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Typed activity fact: one row per raw open, click or bounce record."""
    return _build_one(spark, source_dir, EMAIL_ACTIVITY, target_root)


BUILD_RUN = "build"
RUN_COLUMN = "run_id"


def write_run(df: DataFrame, path: str, run_id: str, replace_all: bool = False) -> None:
    """Write one run's rows as the ``run_id=<run_id>`` partition of a model table.

    A full build replaces the whole table; a refresh overwrites only its own
    partition, so retrying a run rewrites the same rows instead of adding them
    twice.
    """
    out = df.withColumn(RUN_COLUMN, F.lit(run_id))
    writer = out.write.mode("overwrite").partitionBy(RUN_COLUMN)
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def run_together(steps: list[Callable[[], None]], workers: int = 8) -> None:
    """Run independent Spark writes as concurrent jobs and wait for all of them.

    Each table of a build is small next to the cluster, so submitting them
    together keeps executors busy instead of running one short job at a time.
    The first failure is raised after all steps finish.
    """
    if not steps:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    for future in futures:
        future.result()


def read_model(spark: SparkSession, root: str, model: Model, with_run: bool = False) -> DataFrame:
    """A stored model table with its declared columns (run partition hidden unless asked)."""
    schema = f"{model.ddl()}, {RUN_COLUMN} string"
    df = spark.read.schema(schema).parquet(table_path(root, model.name))
    return df.select(*model.column_names, *([RUN_COLUMN] if with_run else []))


def write_models(campaign_parsed: DataFrame, activity_parsed: DataFrame, target_root: str,
                 strict: bool = True) -> dict[str, str]:
    """Full build: write all eight tables under ``target_root``, replacing earlier versions.

    The campaign JSON is parsed once into a typed wide table stored next to the
    models; the seven campaign tables are projections and aggregates of it.
    Returns the path of each table.
    """
    spark = campaign_parsed.sparkSession
    replace_table(spark.range(1).select(F.lit(uuid.uuid4().hex).alias("generation")),
                  table_path(target_root, "_generation"))
    staging = table_path(target_root, f"_runs/{BUILD_RUN}/campaign_wide")
    replace_table(campaign_wide(campaign_parsed, strict), staging)
    wide = spark.read.parquet(staging)
    paths = {m.name: table_path(target_root, m.name) for m in ALL_MODELS}
    steps = [
        (lambda m=m: write_run(model_from_wide(wide, m), paths[m.name], BUILD_RUN, replace_all=True))
        for m in CAMPAIGN_MODELS
    ]
    steps.append(lambda: write_run(build_model(activity_parsed, EMAIL_ACTIVITY, strict),
                                   paths[EMAIL_ACTIVITY.name], BUILD_RUN, replace_all=True))
    run_together(steps)
    return paths


def run_folder(spark: SparkSession, root: str) -> str:
    """Where refreshes of the present build keep their log and deltas.

    Each full build starts a new one, so a run id used before it is a new run after it.
    """
    generation = spark.read.schema("generation string").parquet(table_path(root, "_generation")).first()
    return table_path(root, f"_runs/{generation[0]}")


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` of written tables, counted in one Spark job."""
    parts = [spark.read.parquet(p).select(F.lit(name).alias("table_name")) for name, p in paths.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def build_models(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Full build of the eight model tables from the raw campaign and activity tables."""
    root = target_root or new_run_dir(spark, "models")
    paths = write_models(read_sync(spark, source_dir, "campaign_sync"),
                         read_sync(spark, source_dir, "activity_sync"), root)
    return table_counts(spark, paths)


# Envelope and key checks ------------------------------------------------------------


def unwrap(parsed: DataFrame) -> DataFrame:
    """``(file_path, line_no, row_key, payload)``: envelope key and bare payload as JSON text."""
    return parsed.select(
        "file_path", "line_no",
        J.content_key("doc").alias("row_key"),
        J.canonical_json("payload").alias("payload"),
    )


def unwrap_envelope(spark: SparkSession, source_dir: str, table: str = "campaign_sync") -> DataFrame:
    """Split raw sync records into a row key and the bare payload, for any sync table."""
    return unwrap(read_sync(spark, source_dir, table))


# Child objects of a campaign payload whose keys the models store.
KEYED_OBJECTS = ("delivery_status", "recipients", "report_summary", "report_summary.ecommerce",
                 "settings", "tracking")


def key_laws(parsed: DataFrame) -> DataFrame:
    """Per child object: distinct JSON values versus distinct content keys (they must agree)."""
    missing = F.lit("\u0000missing")
    entries = []
    for name in KEYED_OBJECTS:
        value = J.get("payload", *name.split("."))
        entries.append(F.struct(
            F.lit(name).alias("object_name"),
            F.coalesce(J.comparable_json(value), missing).alias("value_text"),
            J.content_key(value).alias("key"),
        ))
    exploded = parsed.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return exploded.groupBy("object_name").agg(
        F.countDistinct("value_text").alias("distinct_values"),
        F.countDistinct("key").alias("distinct_keys"),
    )


def content_key_laws(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that campaign child objects get one key per distinct value, regardless of key order."""
    return key_laws(read_sync(spark, source_dir, "campaign_sync"))


# Referential integrity ------------------------------------------------------------

# (referring table, key column, referred table) for every key the model stores.
REFERENCES = (
    ("campaign_fact", "delivery_status_id", "campaign_delivery_status"),
    ("campaign_fact", "recipients_id", "campaign_recipients"),
    ("campaign_fact", "report_summary_id", "campaign_reports"),
    ("campaign_fact", "settings_id", "campaign_settings"),
    ("campaign_fact", "tracking_id", "campaign_tracking"),
    ("campaign_reports", "ecommerce_id", "campaign_reports_ecommerce"),
)


def key_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored key: referring rows, distinct keys, and keys with no row in the referred table.

    Keys are made distinct before the anti-join, so a key used by a third of
    all campaigns is one row on each side of the join.
    """
    parts = []
    for source, column, target in REFERENCES:
        refs = tables[source].groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[target].select(F.col(MODELS[target].key).alias("key")).distinct() \
            .withColumn("_known", F.lit(True))
        lacking = F.col("_known").isNull()
        checked = refs.join(known, "key", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("referring_rows"),
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(lacking, F.lit(1))).alias("missing_keys"),
            F.coalesce(F.sum(F.when(lacking, F.col("n"))), F.lit(0)).alias("orphan_rows"))
        parts.append(checked.select(
            F.lit(source).alias("table_name"), F.lit(column).alias("key_column"),
            F.lit(target).alias("referred_table"),
            "referring_rows", "keys", "missing_keys", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every stored content key of a full build finds its dimension row."""
    wide = stored(campaign_wide(read_sync(spark, source_dir, "campaign_sync")), "key-integrity")
    return key_integrity({m.name: model_from_wide(wide, m) for m in CAMPAIGN_MODELS})
