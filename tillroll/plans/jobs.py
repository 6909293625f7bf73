"""Warehouse jobs: batch ingest, daily load, dashboard refresh, day close and backfill.

Jobs read and write a ``Warehouse``. Each is safe to rerun: a batch is staged
once, facts and dimension members are anti-joined against what is stored,
and a purge takes out only what the load has read. The query functions at the
end run a job on a fresh warehouse over exported tables and return what the
job produced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dashboard, dimensions, enrich, ingest, quality, repair
from tillroll.operators.ingest import IngestSettings
from tillroll.operators.joins import match_history
from tillroll.plans.loading import BRAND_SALES_TODAY_SQL, ENRICH_SALES_SQL
from tillroll.plans.reporting import BRAND_MARGIN_SQL, BRAND_TOTALS_SQL
from tillroll.schemas import FACT_COLUMNS, LINE_KEY, STAGING_COLUMNS
from tillroll.session import scratch_folder
from tillroll.sources.tables import TableSource
from tillroll.sources.warehouse import StagedFolder, Warehouse, overlaid_warehouse

RUN_DATE = dt.date(2025, 7, 31)
COMPACT_FILE_BYTES = 128 * 1024 * 1024


class KeyViolationError(RuntimeError):
    """A lookup table breaks its logical key; the load stopped before writing."""


class UnloadableLinesError(RuntimeError):
    """A line has an amount too large for its fact column; the load stopped before writing."""


def checkpointed(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, so a result used several times is computed once,
    and a lost executor re-reads the written files instead of recomputing.
    """
    folder = scratch_folder(spark, purpose)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def offsets_name(messages: DataFrame) -> str:
    """A name for a batch that depends on its (partition, offset) pairs alone."""
    marks = messages.agg(
        F.count(F.lit(1)),
        F.min("ingest_seq"),
        F.max("ingest_seq"),
        F.expr("bit_xor(xxhash64(source_partition, ingest_seq))"),
    ).first()
    return "batch-" + hashlib.sha256(repr(tuple(marks)).encode()).hexdigest()[:32]


def ingest_batch(
    wh: Warehouse,
    messages: DataFrame,
    settings: IngestSettings = IngestSettings(),
    batch_id: int | None = None,
    write: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Judge messages, stage the lines of ok ones and quarantine the rest.

    ``write`` names the batch, by default after its offsets, and a name is
    staged once: rerunning the same messages adds nothing. ``batch_id`` is its
    place in the order of arrival, by default its largest offset. Returns
    (staged lines, rejects).
    """
    spark = wh.spark
    judged = ingest.judge(messages, settings)
    # Keep only what the two outputs need: the payload of rejects, the kept
    # items of ok messages. Written once, so the payloads are parsed once.
    ok = F.col("verdict") == "ok"
    narrow = judged.select(
        "ingest_seq",
        "source_partition",
        "receipt_id",
        "store_id",
        "datetime_text",
        "sale_time",
        "verdict",
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.col("_kept")).alias("_kept"),
    )
    judged = checkpointed(spark, narrow, "judged")
    if batch_id is None:
        batch_id = judged.agg(F.max("ingest_seq")).first()[0]
    lines = ingest.staged_lines(judged, settings)
    rejected = ingest.rejects(judged)
    if batch_id is not None:
        write = write or offsets_name(judged)
        wh.append_staging(lines, write, batch_id)
        wh.append_rejects(rejected, write, batch_id)
    return (
        lines.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        rejected,
    )


def check_lookup_keys(wh_or_tables) -> None:
    """Stop with KeyViolationError when a lookup key is NULL or repeated."""
    tables = {name: wh_or_tables.table(name) for name in quality.LOOKUP_TABLES}
    violations = quality.table_key_violations(tables)
    found = violations.limit(5).collect()
    if found:
        shown = ", ".join(f"{r.table_name}[{r.key_text}] x{r.rows}" for r in found)
        raise KeyViolationError(f"lookup keys violated: {shown}")


def check_amounts(priced: DataFrame) -> None:
    """Stop with UnloadableLinesError when an amount does not fit its fact column; such a margin becomes NULL."""
    amounts = {name: c for name, c in enrich.line_measures().items() if name != "profit_margin"}
    marked = priced.select("receipt_id", "sku_id", enrich.misfits(amounts).alias("misfits"))
    found = marked.where(F.size("misfits") > 0).limit(5).collect()
    if found:
        shown = "; ".join(f"{', '.join(r.misfits)} of {r.receipt_id}, {r.sku_id}" for r in found)
        raise UnloadableLinesError(f"amounts too large for fact_sales: {shown}")


def add_members(wh: Warehouse, folders: list[StagedFolder]) -> None:
    """Append the SKUs, stores and dates of these staged folders that the dimensions lack.

    Members are never removed, so folders that ``wh`` has been through are not
    read again. Each query anti-joins the dimension it appends to, so a rerun
    after a failure adds no member twice.
    """
    unseen = [f for f in folders if f.path not in wh.with_members]
    if not unseen:
        return
    staging = wh.read_staged(unseen).select(*STAGING_COLUMNS)
    wh.append("dim_sku", dimensions.new_sku_members(staging, wh.table("dim_sku")))
    wh.append("dim_store", dimensions.new_store_members(staging, wh.table("dim_store")))
    wh.append("dim_date", dimensions.new_date_members(staging, wh.table("dim_date")))
    wh.with_members.update(f.path for f in unseen)


def load_warehouse(
    wh: Warehouse,
    run_date: dt.date = RUN_DATE,
    check_keys: bool = True,
    folders: list[StagedFolder] | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Daily load: new dimension members, the run date's new facts, then the purge.

    The load lists the staged folders first, reads those and purges those, so
    lines staged while it runs neither load nor purge. New lines are
    priced and their amounts checked before anything is written; they are stored
    once in the checkpoint folder, which the returned DataFrame reads.

    ``folders`` limits the load to staged folders that the caller has listed, and
    ``history`` holds all keys of theirs that are facts already; by default it is
    the fact table.
    """
    spark = wh.spark
    if check_keys:
        check_lookup_keys(wh)
    if folders is None:
        folders = wh.staged_folders()
    of_day = [f for f in folders if f.sale_date == run_date.isoformat()]
    day = wh.read_staged(of_day).select(*STAGING_COLUMNS)

    lines = enrich.new_lines(day, wh.table("fact_sales") if history is None else history, run_date)
    lookups = [wh.table(name) for name in ("promotions", "sku_costs", "sku_compensations")]
    priced = checkpointed(spark, enrich.with_prices(lines, *lookups), "priced-lines")
    check_amounts(priced)
    facts = enrich.to_fact_rows(enrich.with_measures(priced), run_date)
    add_members(wh, folders)
    wh.append("fact_sales", facts)
    wh.purge_staged(of_day)
    return facts.select(*FACT_COLUMNS)


def repair_unknown_profit(wh: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Fill in delivered costs and rates that stored facts lack, and recompute their profit.

    Rewrites the days that have such facts and no others, in one commit. Returns
    the changed facts as they now stand; a second run finds none.
    """
    facts = wh.table("fact_sales")
    changed = checkpointed(wh.spark, repair.filled_facts(facts, deliveries).where("filled").drop("filled"), "repaired-facts")
    days = [r.date_id for r in changed.select("date_id").distinct().collect()]
    if days:
        wh.rewrite_facts(days, lambda rows: repair.filled_facts(rows, deliveries).drop("filled"))
    return changed


def compact_facts(wh: Warehouse, file_bytes: int = COMPACT_FILE_BYTES) -> DataFrame:
    """Merge each day's fact files into as few as ``file_bytes`` allows; days that are compact stay as they are.

    Returns the facts, revenue and files of each day as they stand afterwards.
    The merged files count from one commit on, which also retires the old ones,
    and facts appended meanwhile keep their own files.
    """
    by_day = wh.fact_files().groupBy("date_id").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).cast("int")
    loose = {r.date_id: r.needed for r in by_day.withColumn("needed", needed).where("files > needed").collect()}
    if loose:
        parts = wh.spark.createDataFrame(list(loose.items()), "date_id date, _parts int")

        def spread(rows: DataFrame) -> DataFrame:
            part = F.pmod(F.xxhash64("receipt_id", "sku_id"), F.col("_parts"))
            dealt = rows.join(F.broadcast(parts), "date_id").withColumn("_part", part)
            return dealt.repartition(sum(loose.values()), "date_id", "_part").drop("_parts", "_part")

        wh.rewrite_facts(list(loose), lambda rows: rows, spread)
    return wh.fact_files().groupBy("date_id").agg(
        F.sum("facts").alias("facts"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.count("*").alias("files")
    )


def retry_rejected(wh: Warehouse, settings: IngestSettings) -> DataFrame:
    """Judge quarantined messages again, stage those that now pass and keep the others with their new verdicts.

    Returns the staged lines. The new verdicts are stored before anything follows
    from them, so a retry that broke off is finished by the next run as it was
    judged. A retry that would change nothing writes no lines and no rejects.
    """
    unfinished = wh.unfinished_retry()
    earlier = None if unfinished is None else _finish_retry(wh, unfinished, settings)
    writes = wh.open_quarantine()
    old = wh.read_quarantined(writes)
    messages = old.select("ingest_seq", "source_partition", "value").withColumn("broker_ts", F.lit(None).cast("timestamp"))
    judged = ingest.judge(messages, settings).select(
        "ingest_seq", "source_partition", "receipt_id", "store_id", "datetime_text", "sale_time", "verdict", "value", "_kept"
    )
    retry = f"retry-{uuid.uuid4().hex}"
    judged.write.parquet(wh.path(f"retried_messages/{retry}"))
    mark = F.sum(F.xxhash64("source_partition", "ingest_seq", "verdict").cast("decimal(38,0)"))
    if old.agg(mark).first() != wh.spark.read.parquet(wh.path(f"retried_messages/{retry}")).agg(mark).first():
        wh.begin_retry(retry, writes)
        lines = _finish_retry(wh, retry, settings)
        return lines if earlier is None else earlier.union(lines)
    return earlier if earlier is not None else wh.read_staged([]).drop("sale_date")


def _finish_retry(wh: Warehouse, retry: str, settings: IngestSettings) -> DataFrame:
    """Store what a retry has judged: first the lines, then the rejects, which take the place of the old ones."""
    judged = wh.spark.read.parquet(wh.path(f"retried_messages/{retry}"))
    tops = [wh.stored(name).agg(F.max("batch_id")).first()[0] for name in ("staging_receipts", "rejected_receipts")]
    batch_id = max([0, *(top + 1 for top in tops if top is not None)])
    lines = ingest.staged_lines(judged, settings).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    wh.append_staging(lines, retry)
    wh.append_rejects(ingest.rejects(judged), retry, batch_id)
    return lines.select(*STAGING_COLUMNS)


def refresh_dashboard(wh: Warehouse, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Recompute the run date's brand rows from the facts and upsert them as a new version.

    The current dashboard is read at a version fixed when the plan is built,
    so writing the next version beside it cannot change what the merge reads.
    """
    fresh = dashboard.fresh_dashboard_rows(wh.table("fact_sales"), run_date)
    wh.write_dashboard(dashboard.upsert_dashboard(wh.dashboard(), fresh))
    return wh.dashboard()


def daily_close(
    wh: Warehouse,
    messages: DataFrame,
    run_date: dt.date = RUN_DATE,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Ingest the messages, load the run date, refresh the dashboard; return the dashboard.

    The messages are staged under a batch id above every staged batch, so
    lines staged earlier keep their place as first arrivals.
    """
    staged_max = wh.stored("staging_receipts").agg(F.max("batch_id")).first()[0]
    offset_max = messages.agg(F.max("ingest_seq")).first()[0]
    candidates = [0]
    if staged_max is not None:
        candidates.append(staged_max + 1)
    if offset_max is not None:
        candidates.append(offset_max)
    batch_id = max(candidates)
    ingest_batch(wh, messages, settings, batch_id)
    load_warehouse(wh, run_date)
    return refresh_dashboard(wh, run_date)


def backfill_staged_days(wh: Warehouse, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Load and refresh every staged sale date up to ``run_date``, oldest first.

    The list of dates is one small aggregate (a few dozen values at most);
    each day is a full load and refresh reading what the previous day left.
    The lookups do not change during a backfill, so their keys are checked
    once, before the first day writes anything. The fact table is searched for
    the staged keys once too; each day then only adds the facts of the days
    before it. Lines staged meanwhile wait for the next backfill.
    """
    check_lookup_keys(wh)
    folders = wh.staged_folders()
    staged = wh.read_staged(folders).where(F.col("sale_date") <= F.lit(run_date))
    days = [r.sale_date for r in staged.select("sale_date").distinct().orderBy("sale_date").collect()]
    stored = match_history(staged.select(*LINE_KEY), wh.table("fact_sales"), LINE_KEY, "left_semi")
    history = checkpointed(wh.spark, stored, "stored-keys")
    for day in days:
        facts = load_warehouse(wh, day, check_keys=False, folders=folders, history=history)
        history = history.union(facts.select(*LINE_KEY))
        refresh_dashboard(wh, day)
    return wh.dashboard()


# -- queries over a fresh warehouse -----------------------------------------


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableSource(spark, source_dir).table("receipt_messages")


def ingest_receipts_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every message into a fresh warehouse; returns the lines it staged."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    ingest_batch(wh, _messages(spark, source_dir))
    return wh.table("staging_receipts").select(
        "ingest_seq",
        "item_pos",
        "receipt_id",
        "store_id",
        "datetime",
        "sku_id",
        "brand",
        "price",
        "quantity",
        "discount",
        "promotion_id",
        "source_partition",
        "batch_id",
    )


def rejected_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine every message that is not staged; returns the quarantine table."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    ingest_batch(wh, _messages(spark, source_dir))
    return wh.table("rejected_receipts")


def load_warehouse_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily load for 2025-07-31 on a copy of the tables; returns the appended facts."""
    return load_warehouse(overlaid_warehouse(spark, source_dir), RUN_DATE)


def purge_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purge 2025-07-31 from a copy of staging; returns staging as it stands after."""
    wh = overlaid_warehouse(spark, source_dir)
    wh.purge_staged(wh.staged_folders(RUN_DATE))
    return wh.table("staging_receipts").select(*STAGING_COLUMNS)


def refresh_dashboard_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a copy of the dashboard from the stored facts of 2025-07-31."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"), TableSource(spark, source_dir))
    return refresh_dashboard(wh, RUN_DATE)


def upsert_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge today's brand rows computed from staging into a copy of the dashboard."""
    t = TableSource(spark, source_dir)
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"), t)
    fresh_facts = enrich.enrich_sales(
        t.table("staging_receipts"),
        t.table("promotions"),
        t.table("sku_costs"),
        t.table("sku_compensations"),
        t.table("fact_sales"),
        RUN_DATE,
    )
    fresh = dashboard.dashboard_from_facts(fresh_facts)
    wh.write_dashboard(dashboard.upsert_dashboard(wh.dashboard(), fresh))
    return wh.dashboard()


def dashboard_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a refresh for 2025-07-31 would do to each brand of the dashboard."""
    t = TableSource(spark, source_dir)
    fresh = dashboard.fresh_dashboard_rows(t.table("fact_sales"), RUN_DATE)
    return dashboard.dashboard_changes(t.table("sales_dashboard_today"), fresh)


def daily_close_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close 2025-07-31 on a copy of the warehouse; returns the new dashboard."""
    wh = overlaid_warehouse(spark, source_dir)
    return daily_close(wh, _messages(spark, source_dir), RUN_DATE)


def backfill_staged_days_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every staged day up to 2025-07-31 on a copy; returns the final dashboard."""
    return backfill_staged_days(overlaid_warehouse(spark, source_dir), RUN_DATE)


def repair_unknown_profit_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair a copy of the facts with the prices that suppliers delivered late; returns the changed facts."""
    source = TableSource(spark, source_dir)
    wh = Warehouse(spark, scratch_folder(spark, "warehouse")).seed_from(source, ("fact_sales",))
    return repair_unknown_profit(wh, source.table("supplier_prices"))


def compact_facts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact a copy of the facts; returns each day's facts, revenue and files."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse")).seed_from(TableSource(spark, source_dir), ("fact_sales",))
    return compact_facts(wh)


# -- reference SQL of the job results -----------------------------------------

PURGE_STAGING_SQL = """
SELECT * FROM staging_receipts
WHERE NOT (datetime >= TIMESTAMP '2025-07-31 00:00:00' AND datetime < TIMESTAMP '2025-08-01 00:00:00')
"""

COMPACT_FACTS_SQL = "SELECT date_id, COUNT(*) AS facts, SUM(revenue) AS revenue, 1 AS files FROM fact_sales GROUP BY date_id"

REPAIR_UNKNOWN_PROFIT_SQL = """
WITH filled AS (
  SELECT f.* EXCLUDE (cost_price, compensation_percent),
         COALESCE(f.cost_price, s.cost_price) AS cost_price,
         COALESCE(f.compensation_percent, s.compensation_percent) AS compensation_percent
  FROM fact_sales f JOIN supplier_prices s ON s.sku_id = f.sku_id
  WHERE (f.cost_price IS NULL AND s.cost_price IS NOT NULL)
     OR (f.compensation_percent IS NULL AND s.compensation_percent IS NOT NULL)),
measured AS (  -- profit and revenue in millionths, whole numbers
  SELECT *, CAST(revenue * 1000000 - cost_price * quantity * 1000000 + compensation_percent * cost_price * quantity * 10000 AS HUGEINT) AS p,
         CAST(revenue * 1000000 AS HUGEINT) AS r
  FROM filled)
SELECT receipt_id, store_id, date_id, sku_id, brand, quantity, price, discount, cost_price, compensation_percent, revenue,
       CAST(cost_price * quantity AS DECIMAL(10,2)) AS cost,
       CAST(compensation_percent * cost_price * quantity / 100 AS DECIMAL(10,2)) AS compensation,
       CAST(sign(p) * ((abs(p) + 5000) // 10000) AS DECIMAL(16,0)) * 0.01 AS profit,
       CASE WHEN r = 0 THEN 0.00
            WHEN (200 * abs(p) + abs(r)) // (2 * abs(r)) < 100000
            THEN CAST(sign(p) * sign(r) * ((200 * abs(p) + abs(r)) // (2 * abs(r))) AS DECIMAL(16,0)) * 0.01 END AS profit_margin
FROM measured
"""


def _upserted_sql(fresh_sql: str) -> str:
    return f"""
SELECT brand, total_sales, total_discounts, total_cost, total_compensation, total_profit, profit_margin
FROM ({fresh_sql}) fresh
UNION ALL
SELECT brand, total_sales, total_discounts, total_cost, total_compensation, total_profit, profit_margin
FROM sales_dashboard_today cur
WHERE NOT EXISTS (SELECT 1 FROM ({fresh_sql}) f WHERE f.brand = cur.brand)
"""


def _fresh_from_facts_sql() -> str:
    return f"""
SELECT t.brand, t.total_sales, t.total_discounts, t.total_cost, t.total_compensation, t.total_profit,
       m.profit_margin
FROM ({BRAND_TOTALS_SQL}) t JOIN ({BRAND_MARGIN_SQL}) m ON t.brand = m.brand
"""


REFRESH_DASHBOARD_SQL = _upserted_sql(_fresh_from_facts_sql())

UPSERT_DASHBOARD_SQL = _upserted_sql(BRAND_SALES_TODAY_SQL)

LOAD_WAREHOUSE_SQL = ENRICH_SALES_SQL

DASHBOARD_CHANGES_SQL = f"""
SELECT COALESCE(cur.brand, fresh.brand) AS brand,
       CASE WHEN cur.brand IS NULL THEN 'inserted' WHEN fresh.brand IS NULL THEN 'kept' ELSE 'replaced' END AS change,
       cur.total_sales AS old_total_sales,
       CASE WHEN fresh.brand IS NULL THEN cur.total_sales ELSE fresh.total_sales END AS new_total_sales
FROM sales_dashboard_today cur FULL OUTER JOIN ({_fresh_from_facts_sql()}) fresh ON cur.brand = fresh.brand
"""
