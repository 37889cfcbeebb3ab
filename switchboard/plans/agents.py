"""Agent (user) jobs beyond the plain dimension build: point-in-time view,
idempotent re-application, change capture of the newest drops, unknown roles
and reporting chains; plus CRM export and client change hashes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.rows import compat_hash, null_safe_hash
from switchboard.operators import scd2
from switchboard.plans import dimensions as D
from switchboard.plans.extracts import client_rows
from switchboard.sources import landing as L
from switchboard.sources.tables import read_table
from switchboard.store import Store

AS_OF_DAY = dt.date(2024, 7, 1)


def agent_dimension_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = D.dimension_history(spark, tables_dir, "agent")
    return scd2.as_of_view(dim, AS_OF_DAY).select(
        "user_id", "user_key_id", "organisation_id", "status", "is_active", "start_date", "end_date")


def _last_drop_flags(drops: DataFrame) -> DataFrame:
    w = Window.partitionBy(L.org_code()).orderBy(F.col("modified_at").desc(), F.col("file_path").desc())
    return drops.withColumn("_is_last", F.row_number().over(w) == 1)


def _batch_of(records: DataFrame, spec) -> DataFrame:
    """Records of several drops as one batch: the last line per key in a
    drop, then the latest drop per key; keeps the drop's as_of."""
    per_drop = scd2._last_line_per_key(records, spec, ["file_path"])
    w = Window.partitionBy(spec.natural_key).orderBy(F.col("modified_at").desc(), F.col("file_path").desc())
    return per_drop.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def agent_dimension_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-apply every org folder's last user drop to the built dimension."""
    spec = D.AGENT
    store = Store.for_job(spark, "agent_dimension_rerun")
    files = L.read_landing(spark, tables_dir)
    dim = D.history(files, spec, store)
    last = _last_drop_flags(D.drops(files, spec)).filter("_is_last").drop("_is_last")
    records, _ = D.drop_records(last, spec)
    batch = _batch_of(records, spec).select(*spec.column_names, "as_of")
    again = scd2.scd2_apply(dim, batch, spec, F.col("as_of"), scd2.max_surrogate(dim, spec))
    return store.write("agent_dim_rerun", again)


def cdc_delta_latest_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New or changed users of each org folder's newest drop against the
    dimension built from all earlier drops."""
    spec = D.AGENT
    store = Store.for_job(spark, "cdc_delta_latest_user")
    flagged = _last_drop_flags(D.drops(L.read_landing(spark, tables_dir), spec))
    earlier, _ = D.drop_records(flagged.filter("NOT _is_last").drop("_is_last"), spec)
    target = store.write("agent_dim_before", scd2.replay_history(store.write("silver_before", earlier), spec))
    latest, _ = D.drop_records(flagged.filter("_is_last").drop("_is_last"), spec)
    batch = _batch_of(latest, spec).withColumn("org_code", L.org_code())
    delta = scd2.cdc_delta(batch, target, spec)
    return delta.select(F.col("user_id").cast("bigint"), "org_code", "action")


def unknown_role_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = read_table(spark, tables_dir, "agent_docs")
    roles = read_table(spark, tables_dir, "role_docs").select(F.col("role_id").alias("role_id_id"))
    unknown = users.join(F.broadcast(roles), "role_id_id", "left_anti")
    return unknown.groupBy("user_id").agg(F.min("role_id_id").alias("role_id"),
                                          F.count(F.lit(1)).alias("rows"))


def manager_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top manager, depth, dangling end and loop flag of each user's chain.

    Pointer doubling: every round, each user jumps to the node its current
    target points to and adds that node's distance, so after k rounds chains
    up to 2^k steps are resolved. Terminal users (no manager, or a manager
    that is no user) point to themselves with distance 0. After
    ceil(log2(users)) + 1 rounds, a user whose target is still not terminal
    reaches a loop. Each round is a join on user id, written to the run's
    store so that lineage stays short.
    """
    store = Store.for_job(spark, "manager_chain")
    users = read_table(spark, tables_dir, "agent_docs")
    ids = users.select("user_id").distinct()
    mgr = users.groupBy("user_id").agg(F.min("manager_id").alias("manager_id"))
    known = ids.select(F.col("user_id").alias("manager_id"), F.lit(True).alias("_known"))
    edges = mgr.join(known, "manager_id", "left")
    step = F.col("manager_id").isNotNull() & F.col("_known").isNotNull()
    state = store.write("round_0", edges.select(
        "user_id",
        F.when(step, F.col("manager_id")).otherwise(F.col("user_id")).alias("target"),
        F.when(step, 1).otherwise(0).alias("dist"),
        (~step).alias("terminal"),
        (F.col("manager_id").isNotNull() & F.col("_known").isNull()).alias("dangling")))
    n = state.count()
    rounds = int(math.ceil(math.log2(max(n, 2)))) + 1
    info = state.select("user_id", "terminal", "dangling")
    for r in range(1, rounds + 1):
        nxt = state.select(F.col("user_id").alias("target"), F.col("target").alias("_t2"),
                           F.col("dist").alias("_d2"))
        state = store.write(f"round_{r}", state.join(nxt, "target", "left").select(
            "user_id", F.col("_t2").alias("target"), (F.col("dist") + F.col("_d2")).alias("dist"),
            "terminal", "dangling"))
    ends = info.select(F.col("user_id").alias("target"), F.col("terminal").alias("_end_terminal"),
                       F.col("dangling").alias("_end_dangling"))
    final = state.select("user_id", "target", "dist").join(ends, "target", "left")
    loop = ~F.col("_end_terminal")
    return final.select(
        F.col("user_id").cast("bigint"),
        F.when(~loop, F.col("target")).cast("bigint").alias("top_manager_id"),
        F.when(~loop, F.col("dist")).cast("int").alias("depth"),
        F.when(~loop, F.col("_end_dangling")).alias("dangling"),
        loop.alias("in_loop"))


def crm_bi_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed CRM customers for the reporting tool, also written as
    JSON records to the run's export folder."""
    spec = D.CRM
    store = Store.for_job(spark, "crm_bi_export")
    dim = D.history(L.read_landing(spark, tables_dir), spec, store)
    current = scd2.active(dim).select(*spec.column_names)
    current.write.mode("errorifexists").option("ignoreNullFields", "false").json(store.path("bi_export"))
    return current


def client_record_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = client_rows(spark, tables_dir)
    cols = [F.col(c) for c in rows.columns[1:]]
    return rows.select("client_id", compat_hash(*cols).alias("compat_hash"),
                       null_safe_hash(*cols).alias("null_safe_hash"))


# Users with a null or unknown role id.
UNKNOWN_ROLE_SQL = """
SELECT user_id, min(role_id_id) AS role_id, count(*) AS rows
FROM agent_docs a
WHERE role_id_id IS NULL OR NOT EXISTS (SELECT 1 FROM role_docs r WHERE r.role_id = a.role_id_id)
GROUP BY user_id
"""

# Change hashes of client records, nulls skipped and nulls marked.
CLIENT_RECORD_HASH_SQL = """
SELECT customer_id AS client_id,
  sha1(concat_ws('||', CAST(organisation_id_id AS VARCHAR), customer_first_name, customer_last_name,
                 language, customer_email, customer_mobile)) AS compat_hash,
  sha1(concat_ws('||', coalesce(CAST(organisation_id_id AS VARCHAR), chr(1)),
                 coalesce(customer_first_name, chr(1)), coalesce(customer_last_name, chr(1)),
                 coalesce(language, chr(1)), coalesce(customer_email, chr(1)),
                 coalesce(customer_mobile, chr(1)))) AS null_safe_hash
FROM client_docs
"""
