"""Batch jobs: bronze ingestion, silver cleansing, gold marts, publishing, semantic models.

Each job reads the previous layer from storage, writes its own layer table by
table, and returns a small report DataFrame. Row counts come from the stored tables, where
Parquet keeps them in its footers, or from the last stage of a write, so they stay exact
when a lost executor makes Spark repeat a stage. Jobs write only under the folder they are given; the
``(spark, data_dir)`` functions at the end pick a fresh folder under the
session's checkpoint folder, which a cluster keeps on shared storage.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from emporium.contracts import CONTRACTS, RAW_TABLES, SILVER_LEVELS
from emporium.operators import marts as m
from emporium.operators import quality
from emporium.operators.bronze import conform_types, dedup_exact, drift_findings, stamp_lineage
from emporium.operators.cleansing import ACCEPTED, IMPUTED, tag_rows, translate_category
from emporium.operators.integrity import VIOLATION, checks_for, missing_keys, tag_missing
from emporium.operators.prefilter import with_possible_match
from emporium.plans.gold import Marts
from emporium.plans.layers import Layers
from emporium.plans.serving_tables import SERVING_TABLES, ServingTable, conform, constraint_counts, repeated_key_count, repeated_keys
from emporium.session import work_dir
from emporium.sources.raw import read_raw_table, table_path
from emporium.sources.sinks import write_parquet

log = logging.getLogger(__name__)
T = TypeVar("T")


# Independent tables are written as concurrent Spark jobs from this many driver threads.
PARALLEL_WRITES = 4


def run_concurrently(tasks: list[Callable[[], T]], workers: int = PARALLEL_WRITES) -> list[T]:
    """Run independent Spark actions from a few driver threads; results in task order.

    Each task is one table's write, so the scheduler can fill executors left idle
    by another table's last tasks. The first failure is raised after all finish.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def _rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Bronze ----------------------------------------------------------------------------------

# With more hashes of repeated rows than this, most rows look repeated, so the table is deduplicated as a whole.
MAX_REPEATED = 50_000_000

BRONZE_REPORT = _schema(
    ("table_name", StringType()),
    ("input_rows", LongType()),
    ("output_rows", LongType()),
    ("duplicates_removed", LongType()),
    ("schema_valid", BooleanType()),
    ("schema_warnings", LongType()),
)


def dedup_repeated(
    rows: DataFrame, work_path: str, columns: Sequence[str] | None = None, merge: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``dedup_exact``, but hardly any rows pass a shuffle except those whose hash occurs more than once.

    With ``columns`` and ``merge``, rows equal in ``columns`` alone are merged as ``merge`` does it.
    """
    merge = merge or dedup_exact
    code = F.xxhash64(*[F.col(f"`{c}`") for c in columns or rows.columns])
    counts = rows.groupBy(code.alias("__code")).agg(F.count(F.lit(1)).alias("__n"))
    repeated = write_parquet(counts.filter(F.col("__n") > 1).select("__code"), work_path)
    if repeated.count() > MAX_REPEATED:
        return merge(rows)
    coded = with_possible_match(rows.withColumn("__code", code), repeated, "__code", "__repeated").drop("__code")
    part = lambda chosen: coded.filter(chosen).drop("__repeated")
    return part(~F.col("__repeated")).unionByName(merge(part(F.col("__repeated"))))


def run_bronze(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    fmt: str = "parquet",
    strict: bool = False,
    ingested_at: datetime | None = None,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Type, deduplicate and stamp the raw tables, all nine by default, into ``bronze_dir/<table>``.

    Schema findings are logged; with ``strict`` a missing contract column fails
    the job.
    """
    run_time = ingested_at or datetime.now(timezone.utc)

    findings = {}
    for name in tables:
        findings[name] = drift_findings(name, read_raw_table(spark, raw_dir, name, fmt).schema, CONTRACTS[name])
        for f in findings[name]:
            log.warning("schema %s: %s %s (expected %s, found %s)", name, f[2], f[1], f[3], f[4])
        missing = [f[1] for f in findings[name] if f[5] == "error"]
        if strict and missing:
            raise ValueError(f"{name}: missing contract columns {missing}")

    def ingest(name: str) -> tuple:
        raw = read_raw_table(spark, raw_dir, name, fmt)
        deduped = dedup_repeated(conform_types(raw, CONTRACTS[name]), f"{bronze_dir}/_work/repeated_{name}")
        source = table_path(raw_dir, name, fmt).rsplit("/", 1)[-1]
        n_out = write_parquet(stamp_lineage(deduped, source, run_time), f"{bronze_dir}/{name}").count()
        n_in = raw.count()
        valid = not any(f[5] == "error" for f in findings[name])
        warnings = sum(1 for f in findings[name] if f[5] == "warning")
        return (name, n_in, n_out, n_in - n_out, valid, warnings)

    report = run_concurrently([lambda name=name: ingest(name) for name in tables])
    return _rows(spark, report, BRONZE_REPORT)


def read_layer(spark: SparkSession, layer_dir: str, tables: Sequence[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The tables of a written layer."""
    return {name: spark.read.parquet(f"{layer_dir}/{name}") for name in tables}


# Silver ----------------------------------------------------------------------------------

LEDGER = _schema(
    ("table_name", StringType()),
    ("input_rows", LongType()),
    ("output_rows", LongType()),
    ("rejected_rows", LongType()),
    ("ref_violations", LongType()),
    ("null_imputed", LongType()),
)


def run_silver(spark: SparkSession, bronze_dir: str, silver_dir: str) -> DataFrame:
    """Clean bronze, enforce the foreign keys in cascade, write silver; return the ledger.

    Parents are written first and read back, so each child is checked against
    stored rows rather than a growing lineage. Each bronze table is read and cleaned once:
    rows carry what happened to them, and the write that keeps the good ones counts all of
    them on their way. It counts behind the last shuffle, where Spark takes every
    partition's figures once, even if a lost executor makes it repeat earlier stages.
    Keys without a parent are found first, from the key columns alone. They are few as a rule, so
    that whole rows need no shuffle to be checked.
    """
    bronze = read_layer(spark, bronze_dir)
    silver: dict[str, DataFrame] = {}

    def cleanse(name: str) -> tuple:
        rows = tag_rows(bronze[name], name)
        if name == "products":
            rows = translate_category(rows, silver["category_translation"])
        fks = checks_for(name)
        if fks:
            missing = [(fk.column, missing_keys(rows, silver[fk.parent], fk.column)) for fk in fks]
            rows = tag_missing(rows, [(c, write_parquet(keys, f"{silver_dir}/_work/{name}_without_{c}")) for c, keys in missing])
        else:
            rows = rows.withColumn(VIOLATION, F.lit(None).cast("string"))
        accepted, orphaned = F.col(ACCEPTED), F.col(VIOLATION).isNotNull()
        ledger = Observation(f"silver_{name}_{uuid.uuid4().hex[:8]}")
        counted = rows.observe(
            ledger,
            F.count(F.lit(1)).alias("input"),
            F.count_if(accepted & ~orphaned).alias("output"),
            F.count_if(accepted & orphaned).alias("violations"),
            F.count_if(F.col(IMPUTED)).alias("imputed"),
        )
        kept = counted.filter(accepted & ~orphaned).drop(ACCEPTED, IMPUTED, VIOLATION)
        write_parquet(kept, f"{silver_dir}/{name}")
        n = ledger.get
        return (name, n["input"], n["output"], n["input"] - n["output"], n["violations"], n["imputed"])

    ledger = []
    for level in SILVER_LEVELS:
        ledger.extend(run_concurrently([lambda name=name: cleanse(name) for name in level]))
        for name in level:
            silver[name] = spark.read.parquet(f"{silver_dir}/{name}")
    order = {name: i for i, name in enumerate(RAW_TABLES)}
    ledger.sort(key=lambda r: order[r[0]])
    return _rows(spark, ledger, LEDGER)


# Gold -------------------------------------------------------------------------------------

# Written first, so that the quality gate reads them instead of computing them again.
GATED_MARTS = ("product_performance", "customer_lifetime_value", "payment_method_distribution")
GOLD_REPORT = _schema(("mart_name", StringType()), ("domain", StringType()), ("row_count", LongType()))


def mart_path(gold_dir: str, name: str) -> str:
    """Where mart ``name`` is stored: under its declared domain."""
    return f"{gold_dir}/{m.MART_DOMAINS[name]}/{name}"


def read_mart(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """A stored mart, found by name."""
    return spark.read.parquet(mart_path(gold_dir, name))


def run_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    strict: bool = False,
    vip_threshold: float = m.VIP_THRESHOLD,
    high_value_threshold: float = m.HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Build the 21 marts from silver, write each under its domain, gate their quality.

    What several marts need is written once as a work table and read back: first orders
    with their customers, then the items with their orders and the product sums, then
    sales by day, city and product. Weeks, months, years, states and categories are added up from
    those, so few marts scan all items, and none joins them to their orders again.
    """
    marts = Marts(Layers.from_silver(spark, read_layer(spark, silver_dir)), vip_threshold, high_value_threshold)

    for step in Marts.shared_inputs:
        inputs = {name: marts.input(name) for name in step}
        saved = run_concurrently([lambda name=name: write_parquet(inputs[name], f"{gold_dir}/_work/{name}") for name in step])
        marts.use_stored_inputs(**dict(zip(step, saved)))

    def write(names: list[str]) -> list[tuple]:
        plans = {name: marts.get(name) for name in names}  # built on this thread before writing concurrently
        saved = run_concurrently([lambda name=name: write_parquet(plans[name], mart_path(gold_dir, name)) for name in names])
        return [(name, m.MART_DOMAINS[name], mart.count()) for name, mart in zip(names, saved)]

    written = write(list(GATED_MARTS))
    marts.use_stored_marts(**{name: read_mart(spark, gold_dir, name) for name in GATED_MARTS})
    gate = quality.mart_quality_gate(*[read_mart(spark, gold_dir, name) for name in GATED_MARTS]).collect()
    failed = [r["check_name"] for r in gate if not r["passed"]]
    if failed:
        log.warning("mart quality gate failed: %s", failed)
        if strict:
            raise ValueError(f"mart quality gate failed: {failed}")

    rest = [name for name in Marts.names if name not in GATED_MARTS]
    written += write(rest)
    return _rows(spark, sorted(written, key=lambda row: Marts.names.index(row[0])), GOLD_REPORT)


# Publish ----------------------------------------------------------------------------------

RECONCILIATION = _schema(
    ("table_name", StringType()),
    ("source_rows", LongType()),
    ("target_rows", LongType()),
    ("difference", LongType()),
    ("status", StringType()),
)


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` read ``path``: one metadata change, so readers see
    either the old version or the new one, never a mix."""
    if _table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def _new_version(root: str, spec: ServingTable) -> str:
    return f"{root}/{spec.table}/v{datetime.now(timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def create_serving_tables(spark: SparkSession, gold_dir: str, serving_dir: str, database: str = "serving") -> None:
    """Make sure every serving table exists with its declared types, empty if never loaded.

    Only catalog statements: a missing table is declared over an empty version
    folder. Tables that already exist keep their published rows until a load
    replaces them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{serving_dir}/_catalog'")
    for spec in SERVING_TABLES:
        name = f"{database}.{spec.table}"
        if not _table_exists(spark, name):
            schema = conform(read_mart(spark, gold_dir, spec.mart), spec).schema
            spark.catalog.createTable(name, path=_new_version(serving_dir, spec), source="parquet", schema=schema)


@dataclass(frozen=True)
class StagedTable:
    """A conformed version written for a serving table but not yet visible to readers."""

    spec: ServingTable
    version: str
    rows: int
    violations: dict[str, int]


def stage_table(spark: SparkSession, mart: DataFrame, spec: ServingTable, root: str) -> StagedTable:
    """Conform a mart and write it as a new version folder, counting constraint violations.

    Nulls in NOT NULL columns (values that did not fit their type included) and
    over-long labels are observed during the write; repeated keys take one
    grouped count of the written rows.
    """
    version = _new_version(root, spec)
    obs = Observation(f"stage_{spec.table}_{uuid.uuid4().hex[:8]}")
    write_parquet(conform(mart, spec).observe(obs, *constraint_counts(spec)), version)
    counts = dict(obs.get)
    if spec.keys:
        counts["repeated_keys"] = repeated_key_count(spark.read.parquet(version), spec.keys)
    rows = counts.pop("rows")
    return StagedTable(spec, version, rows, {k: v for k, v in counts.items() if v})


def publish_table(spark: SparkSession, mart: DataFrame, spec: ServingTable, root: str, database: str) -> tuple[int, str]:
    """Stage one mart and, if it meets its constraints, switch the serving table to it.

    Returns the rows published and the version's folder; raises ``ValueError``
    on a violation, leaving the previously published version in place.
    """
    staged = stage_table(spark, mart, spec, root)
    if staged.violations:
        raise ValueError(f"{spec.table}: constraint violations {staged.violations}")
    _point_table(spark, f"{database}.{spec.table}", staged.version)
    return staged.rows, staged.version


def validate_published(spark: SparkSession, spec: ServingTable, database: str, expected_rows: int) -> tuple[int, list[str]]:
    """Checks on a published table: row count, then repeated keys, then null keys.

    One query computes all three. Returns the rows found and the problems.
    """
    table = spark.table(f"{database}.{spec.table}")
    checks = [F.count(F.lit(1)).alias("rows")]
    if spec.keys:
        any_null = F.lit(False)
        for k in spec.keys:
            any_null = any_null | F.col(k).isNull()
        checks.append(F.count_if(any_null).alias("null_keys"))
    found = table.agg(*checks)
    if spec.keys:
        found = found.crossJoin(repeated_keys(table, spec.keys).agg(F.count(F.lit(1)).alias("repeated_keys")))
    values = found.first().asDict()
    problems = []
    if values["rows"] != expected_rows:
        problems.append(f"row count {values['rows']} != {expected_rows}")
    elif spec.keys and values["repeated_keys"]:
        problems.append("repeated key")
    elif spec.keys and values["null_keys"]:
        problems.append("null key")
    return values["rows"], problems


def publish_marts(
    spark: SparkSession, gold_dir: str, serving_dir: str, database: str = "serving"
) -> tuple[DataFrame, dict[str, str], bool]:
    """Publish, validate and reconcile; also return each table's published version and success.

    Every mart is staged first (concurrently: staged versions are invisible to
    readers). Then the serving tables are switched one at a time, in order,
    stopping at the first table that violates its constraints; later tables keep
    their previous rows. Validation of the switched tables runs after the loads.
    """
    create_serving_tables(spark, gold_dir, serving_dir, database)
    staged = run_concurrently(
        [lambda spec=spec: stage_table(spark, read_mart(spark, gold_dir, spec.mart), spec, serving_dir) for spec in SERVING_TABLES]
    )
    loaded: dict[str, int] = {}
    versions: dict[str, str] = {}
    failure = None
    for table in staged:
        if table.violations:
            failure = f"{table.spec.table}: constraint violations {table.violations}"
            log.error("publish stopped: %s", failure)
            break
        _point_table(spark, f"{database}.{table.spec.table}", table.version)
        loaded[table.spec.table], versions[table.spec.table] = table.rows, table.version
    published = [spec for spec in SERVING_TABLES if spec.table in loaded]
    checked = run_concurrently(
        [lambda spec=spec: validate_published(spark, spec, database, loaded[spec.table]) for spec in published]
    )
    found = {spec.table: rows for spec, (rows, _) in zip(published, checked)}
    problems = {spec.table: issues for spec, (_, issues) in zip(published, checked) if issues}
    for table, issues in problems.items():
        log.error("validation of %s failed: %s", table, issues)
    rows = []
    for spec in SERVING_TABLES:
        source = loaded.get(spec.table, 0)
        target = found[spec.table] if spec.table in found else spark.table(f"{database}.{spec.table}").count()
        rows.append((spec.table, source, target, target - source, "MATCH" if target == source else "MISMATCH"))
    return _rows(spark, rows, RECONCILIATION), versions, failure is None and not problems


def run_publish(
    spark: SparkSession, gold_dir: str, serving_dir: str, database: str = "serving", strict: bool = False
) -> DataFrame:
    """Publish the 21 marts as serving tables, validate them and reconcile row counts.

    Tables are loaded one at a time; the first failure stops further loads but
    reconciliation still reports every table. With ``strict`` a failure raises
    after the report is built.
    """
    report, _, ok = publish_marts(spark, gold_dir, serving_dir, database)
    if strict and not ok:
        raise ValueError("publish failed; see the reconciliation report")
    return report


# Semantic layer -------------------------------------------------------------------------

SEMANTIC_REPORT = _schema(
    ("model_name", StringType()),
    ("materialization", StringType()),
    ("source_name", StringType()),
    ("row_count", LongType()),
)


def model_table_name(serving_table: str) -> str:
    """``fact_x`` becomes ``fct_x``; ``dim_x`` stays."""
    return "fct_" + serving_table[len("fact_"):] if serving_table.startswith("fact_") else serving_table


def build_semantic_layer(
    spark: SparkSession, model_dir: str, serving_db: str = "serving", database: str = "analytics", strict: bool = False
) -> DataFrame:
    """A staging view over each serving table and a mart table materialised from each view.

    The declared model tests then run on the tables; failures are logged, or raise
    with ``strict``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{model_dir}/_catalog'")
    rows = []
    for spec in SERVING_TABLES:
        view = f"stg_{spec.table}"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT * FROM {serving_db}.{spec.table}")
        table = model_table_name(spec.table)
        obs = Observation(f"{table}_rows")
        spark.table(f"{database}.{view}").observe(obs, F.count(F.lit(1)).alias("n")).write.mode(
            "overwrite"
        ).option("path", f"{model_dir}/{table}").option("compression", "zstd").saveAsTable(f"{database}.{table}")
        n = obs.get["n"]
        rows.append((view, "view", spec.table, n))
        rows.append((table, "table", view, n))
    failing = test_models(spark, database).filter(F.col("status") != "PASS").collect()
    if failing:
        log.warning("model tests failed: %s", [tuple(r) for r in failing])
        if strict:
            raise ValueError(f"model tests failed: {[tuple(r) for r in failing]}")
    return _rows(spark, rows, SEMANTIC_REPORT)


def test_models(spark: SparkSession, database: str = "analytics") -> DataFrame:
    """The declared column tests and the segment accepted-values test on the model tables.

    One row per test: model, column_name, test, failures, status.
    """
    models = {model: spark.table(f"{database}.{model}") for model, _, _ in quality.COLUMN_TESTS}
    column_results = quality.column_tests(models)
    offending = quality.accepted_values(spark.table(f"{database}.dim_customers_clv"), "customer_segment", m.SEGMENTS)
    segment_result = offending.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit("dim_customers_clv").alias("model"),
        F.lit("customer_segment").alias("column_name"),
        F.lit("accepted_values").alias("test"),
        "failures",
        F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )
    return column_results.unionByName(segment_result)


# Restartable daily refresh -------------------------------------------------------------------

STAGES = ("bronze", "silver", "gold", "publish")
# Part of every stage key: raising it makes the next refresh rebuild every stage
# instead of reusing outputs written by an older version of the jobs.
PIPELINE_VERSION = "1"
REFRESH_REPORT = _schema(("table_name", StringType()), ("row_count", LongType()))


def input_fingerprint(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> str:
    """Digest of the raw files' paths, sizes and modification times.

    File contents are not read, and the per-file hashes are summed on the
    executors, so only one number per table reaches the driver however many
    files a table has.
    """
    parts = []
    for name in RAW_TABLES:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(raw_dir, name, fmt))
        digest = files.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
        ).first()
        parts.append(f"{name}:{digest['n']}:{digest['h']}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:20]


def _stage_records(spark: SparkSession, root: str) -> dict[tuple[str, str], dict]:
    """Every completed-stage record under ``root``, keyed by (stage, input key)."""
    rows = spark.read.option("recursiveFileLookup", "true").json(f"{root}/_stages").collect()
    return {(r["stage"], r["key"]): r.asDict() for r in rows}


def _record_stage(spark: SparkSession, root: str, stage: str, key: str, detail: dict | None = None) -> None:
    """Mark a stage complete; the record appears only when Spark commits its write."""
    schema = _schema(("stage", StringType()), ("key", StringType()), ("detail", StringType()), ("done_at", StringType()))
    record = [(stage, key, json.dumps(detail or {}), datetime.now(timezone.utc).isoformat())]
    spark.createDataFrame(record, schema).coalesce(1).write.mode("overwrite").json(f"{root}/_stages/{stage}-{key}")


def run_daily_refresh(
    spark: SparkSession, raw_dir: str, root: str, fmt: str = "parquet", database: str = "serving", strict: bool = False
) -> DataFrame:
    """Bronze, silver, gold and publish, in order, restartable after a stop.

    Each stage writes into a folder keyed by a digest of its inputs (the raw
    files for bronze, the previous stage's key after that) and, once complete,
    records that key. A rerun skips every stage recorded for the same inputs, so
    after a stop it resumes at the first incomplete stage. Published tables
    switch version in one catalog change each; a restarted session re-points the
    catalog at the recorded versions. Returns the published tables' row counts.

    If a table breaks a constraint, that is logged, the tables keep what was last
    published, and the publish stage stays open for the next run. With ``strict`` it
    raises instead.
    """
    key = hashlib.sha256(f"{PIPELINE_VERSION}/{input_fingerprint(spark, raw_dir, fmt)}".encode()).hexdigest()[:20]
    _record_stage(spark, root, "started", key)
    records = _stage_records(spark, root)
    previous = raw_dir
    for stage in STAGES:
        key = hashlib.sha256(f"{key}/{stage}".encode()).hexdigest()[:20]
        stage_dir = f"{root}/{stage}-{key}"
        done = records.get((stage, key))
        if stage == "publish":
            if done is not None:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{stage_dir}/_catalog'")
                for table, version in json.loads(done["detail"]).items():
                    _point_table(spark, f"{database}.{table}", version)
            else:
                _, versions, ok = publish_marts(spark, previous, stage_dir, database)
                if ok:
                    _record_stage(spark, root, stage, key, versions)
                elif strict:
                    raise RuntimeError("publish did not complete; fix the input and rerun to resume")
                else:
                    log.error("publish did not complete; a rerun resumes there")
            break
        if done is None:
            if stage == "bronze":
                run_bronze(spark, raw_dir, stage_dir, fmt)
            elif stage == "silver":
                run_silver(spark, previous, stage_dir)
            else:
                run_gold(spark, previous, stage_dir)
            _record_stage(spark, root, stage, key)
        else:
            log.info("stage %s already complete for these inputs", stage)
        previous = stage_dir
    rows = [(spec.table, spark.table(f"{database}.{spec.table}").count()) for spec in SERVING_TABLES]
    return _rows(spark, rows, REFRESH_REPORT)


# Jobs over a raw folder -------------------------------------------------------------------------
# Each runs its stage and the stages before it into a fresh folder under the
# session's checkpoint folder and returns its report.


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tables into bronze; one row of counts per table."""
    root = work_dir(spark, "bronze")
    return run_bronze(spark, data_dir, f"{root}/bronze")


def silver_cleanse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, then silver; the cleansing ledger."""
    root = work_dir(spark, "silver")
    run_bronze(spark, data_dir, f"{root}/bronze")
    return run_silver(spark, f"{root}/bronze", f"{root}/silver")


def gold_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver, then the 21 marts; their row counts by domain."""
    root = work_dir(spark, "gold")
    run_bronze(spark, data_dir, f"{root}/bronze")
    run_silver(spark, f"{root}/bronze", f"{root}/silver")
    return run_gold(spark, f"{root}/silver", f"{root}/gold")


def warehouse_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All layers, then publishing; the row-count reconciliation."""
    root = work_dir(spark, "publish")
    run_bronze(spark, data_dir, f"{root}/bronze")
    run_silver(spark, f"{root}/bronze", f"{root}/silver")
    run_gold(spark, f"{root}/silver", f"{root}/gold")
    return run_publish(spark, f"{root}/gold", f"{root}/serving")


def semantic_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """All layers, publishing, then the staging views and mart tables."""
    root = work_dir(spark, "semantic")
    run_bronze(spark, data_dir, f"{root}/bronze")
    run_silver(spark, f"{root}/bronze", f"{root}/silver")
    run_gold(spark, f"{root}/silver", f"{root}/gold")
    run_publish(spark, f"{root}/gold", f"{root}/serving")
    return build_semantic_layer(spark, f"{root}/models")


def daily_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restartable daily refresh into a fresh folder; published row counts."""
    return run_daily_refresh(spark, data_dir, work_dir(spark, "refresh"))
