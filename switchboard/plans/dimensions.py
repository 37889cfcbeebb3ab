"""The six type-2 dimensions built from landing-file drops.

Drops of an entity are its non-empty landing files in (modified_at,
file_path) order, without byte-identical copies inside an org folder; a
drop's ``as_of`` is the UTC date of its drop time. Lines are validated under
the entity's field rules (invalid lines go to quarantine with a remark), typed,
and the last line per key in a drop wins. ``replay_history`` then builds every
version in one set-based plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import scd2
from switchboard.operators.scd2 import DimensionSpec
from switchboard.operators.validation import validate_entity_lines
from switchboard.sources import landing as L
from switchboard.store import Store


def _ts(c: Column) -> Column:
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def _date(c: Column) -> Column:
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def _pick(*names: str):
    return lambda r: [r[n].alias(n) for n in names]


AGENT = DimensionSpec(
    name="agent", entity="user", natural_key="user_id", surrogate_key="user_key_id",
    columns=(("user_id", "bigint"), ("role_id", "bigint"), ("role_name", "string"),
             ("first_name", "string"), ("last_name", "string"), ("email", "string"),
             ("is_active", "boolean"), ("date_joined", "timestamp"), ("user_email", "string"),
             ("organisation_id", "bigint"), ("customer_id", "bigint"), ("user_processes", "string"),
             ("empcode", "string"), ("user_mobile", "string"), ("tenure", "string"),
             ("bucket", "string"), ("status", "string")),
    project=lambda r: [
        r["user_id"].alias("user_id"), r["role_id"].alias("role_id"), r["role_name"].alias("role_name"),
        r["first_name"].alias("first_name"), r["last_name"].alias("last_name"),
        r["email"].alias("email"), r["is_active"].alias("is_active"),
        _ts(r["date_joined"]).alias("date_joined"), r["user_email"].alias("user_email"),
        r["organisation_id"].alias("organisation_id"), r["customer_id"].alias("customer_id"),
        r["processes"].alias("user_processes"), r["empcode"].alias("empcode"),
        r["user_mobile"].alias("user_mobile"), r["tenure"].alias("tenure"),
        r["bucket"].alias("bucket"), r["status"].alias("status")],
)

_ORG_COLS = ("organisation_id", "organisation_name", "organisation_email", "organisation_mobile",
             "organisation_address", "organisation_city", "organisation_state",
             "organisation_country", "organisation_pincode")
ORG = DimensionSpec(
    name="org", entity="organisation", natural_key="organisation_id", surrogate_key="org_key_id",
    columns=tuple((c, "bigint" if c == "organisation_id" else "string") for c in _ORG_COLS),
    project=_pick(*_ORG_COLS),
    # An organisation record with any empty field is not loaded.
    keep=lambda: F.greatest(*[F.col(c).isNull().cast("int") for c in _ORG_COLS]) == 0,
    keep_reason="record: incomplete organisation (null field)",
)

_CLIENT_COLS = ("client_id", "organisation_id", "client_first_name", "client_last_name",
                "client_language", "client_email", "client_mobile")
CLIENT = DimensionSpec(
    name="client", entity="client", natural_key="client_id", surrogate_key="client_key_id",
    columns=tuple((c, "bigint" if c in ("client_id", "organisation_id") else "string")
                  for c in _CLIENT_COLS),
    project=_pick(*_CLIENT_COLS),
)

_PRODUCT_COLS = ("product_id", "organisation_id", "product_name", "category", "description",
                 "owner", "price")
PRODUCT = DimensionSpec(
    name="product", entity="product", natural_key="product_id", surrogate_key="product_key_id",
    columns=tuple((c, "bigint" if c in ("product_id", "organisation_id") else "string")
                  for c in _PRODUCT_COLS),
    project=_pick(*_PRODUCT_COLS),
)

CRM = DimensionSpec(
    name="crm", entity="crm", natural_key="customer_id", surrogate_key="customer_key_id",
    columns=(("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
             ("email", "string"), ("phone_number", "string"), ("DOB", "date"), ("gender", "string"),
             ("address", "string"), ("city", "string"), ("state", "string"), ("country", "string"),
             ("postal_code", "string"), ("customer_income", "decimal(20,2)"),
             ("preferred_language", "string"), ("total_spent", "decimal(20,2)"),
             ("social_profile", "string"), ("customer_since", "timestamp"),
             ("customer_status", "string"), ("customer_churn", "string")),
    project=lambda r: [
        r["customer_id"].alias("customer_id"), r["first_name"].alias("first_name"),
        r["last_name"].alias("last_name"), r["email"].alias("email"),
        r["phone_number"].alias("phone_number"), _date(r["DOB"]).alias("DOB"),
        r["gender"].alias("gender"), r["address"].alias("address"), r["city"].alias("city"),
        r["state"].alias("state"), r["country"].alias("country"),
        r["postal_code"].alias("postal_code"),
        r["customer_income"].try_cast("decimal(20,2)").alias("customer_income"),
        r["preferred_language"].alias("preferred_language"),
        r["total_spent"].try_cast("decimal(20,2)").alias("total_spent"),
        r["social_profile"].alias("social_profile"),
        _ts(r["customer_since"]).alias("customer_since"),
        r["customer_status"].alias("customer_status"), r["customer_churn"].alias("customer_churn")],
    # The customer table requires names and contact fields.
    keep=lambda: (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                  & F.col("email").isNotNull() & F.col("phone_number").isNotNull()),
    keep_reason="record: first_name, last_name, email and phone_number are required",
)

CHANNEL = DimensionSpec(
    name="channel", entity="channel", natural_key="channel_id", surrogate_key="channel_key_id",
    columns=(("channel_id", "bigint"), ("channel_name", "string")),
    project=_pick("channel_id", "channel_name"),
)

# Load order of the nightly run.
SPECS: dict[str, DimensionSpec] = {s.name: s for s in (AGENT, ORG, CLIENT, PRODUCT, CRM, CHANNEL)}


def drops(files: DataFrame, spec: DimensionSpec, deduped: bool = False) -> DataFrame:
    """The entity's drops: first copies of non-empty files, with ``as_of``.

    ``deduped`` says ``files`` already holds only first copies (the copy
    test is per org folder and entity, so it can run once for all entities).
    """
    mine = files.filter(F.col("entity") == spec.entity)
    return (mine if deduped else L.first_copies(mine)).withColumn("as_of", F.to_date("modified_at"))


def drop_records(drop_files: DataFrame, spec: DimensionSpec,
                 keep_checked=None) -> tuple[DataFrame, DataFrame]:
    """(typed loadable records, quarantined lines) of a set of drop files.

    Records keep file_path, modified_at, as_of and line_no so that drops can
    be ordered and the last line per key found. ``keep_checked``, if given,
    stores the validated lines (e.g. as a table of the run) and returns them
    read back, so records and quarantine come from one validation pass.
    """
    lines = L.landing_lines(drop_files).withColumn("as_of", F.to_date("modified_at"))
    checked = validate_entity_lines(lines, spec.entity)
    if keep_checked is not None:
        checked = keep_checked(checked)
    return split_records(checked, spec)


def split_records(checked: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """(typed loadable records, quarantined lines) of validated lines."""
    typed = checked.filter("valid").select(
        "file_path", "modified_at", "as_of", "line_no", "line", *spec.project(F.col("record")))
    typed = typed.filter(F.col(spec.natural_key).isNotNull())
    bad = checked.filter("NOT valid").select("file_path", "line_no", "line", "remark")
    if spec.keep is not None:
        rule = spec.keep()
        bad = bad.unionByName(typed.filter(~rule).select(
            "file_path", "line_no", "line", F.lit(spec.keep_reason).alias("remark")))
        typed = typed.filter(rule)
    return typed.drop("line"), bad


def history(files: DataFrame, spec: DimensionSpec, store: Store, deduped: bool = False) -> DataFrame:
    """Build the dimension: silver records and quarantine are written first,
    then every version after the last drop is replayed and written.

    The validated lines are written once, and silver records and quarantine
    both read that table, so each line is parsed and checked once.
    """
    records, bad = drop_records(drops(files, spec, deduped), spec,
                                keep_checked=lambda df: store.write(f"checked_{spec.entity}", df))
    store.append(f"quarantine_{spec.entity}", bad)
    silver = store.write(f"silver_{spec.entity}", records)
    return store.write(f"{spec.name}_dim", scd2.replay_history(silver, spec))


def dimension_history(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All versions of one dimension after replaying its landing drops."""
    store = Store.for_job(spark, f"{name}_dimension")
    return history(L.read_landing(spark, tables_dir), SPECS[name], store)


def build_all(spark: SparkSession, tables_dir: str, store: Store) -> dict[str, DataFrame]:
    """The six dimensions in load order, written to ``store``.

    Copies of already-received files are removed once for all entities and
    kept as a table of the run, which every dimension then reads.
    """
    firsts = store.write("landing_first_copies", L.first_copies(L.read_landing(spark, tables_dir)))
    return {name: history(firsts, spec, store, deduped=True) for name, spec in SPECS.items()}


def apply_drop(dim: DataFrame, drop_file: DataFrame, spec: DimensionSpec,
               max_key: int, as_of: dt.date) -> DataFrame:
    """Apply one drop (one landing file) to a built dimension."""
    records, _ = drop_records(drop_file, spec)
    batch = scd2._last_line_per_key(records, spec, ["file_path"]).select(*spec.column_names)
    return scd2.scd2_apply(dim, batch, spec, as_of, max_key)


def agent_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent dimension with type-2 history from user drops."""
    return dimension_history(spark, tables_dir, "agent")


def org_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisation dimension; incomplete organisation records are not loaded."""
    return dimension_history(spark, tables_dir, "org")


def client_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_history(spark, tables_dir, "client")


def product_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension; fields are matched by name, price stays text."""
    return dimension_history(spark, tables_dir, "product")


def crm_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM customer dimension, compared in the target's types."""
    return dimension_history(spark, tables_dir, "crm")


def channel_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_history(spark, tables_dir, "channel")
