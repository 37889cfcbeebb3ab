"""Row validation of JSON-lines records against declared field rules.

Each line is parsed once into a VARIANT (``try_parse_json``); the JSON type of
every field is read with ``schema_of_variant``, so a number and a numeric
text stay distinguishable, and a missing field (SQL null) differs from a JSON
null (``VOID``). Rules become column expressions; a failing record gets a
``remark`` that names each failing field with its reason. Valid and invalid
rows come from one pass and always add up to the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT, STR, BOOL, FLOAT = "int", "str", "bool", "float"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = STR
    required: bool = False  # present and non-null


def _f(name: str, kind: str = STR, required: bool = False) -> Field:
    return Field(name, kind, required)


# Field rules of each landing entity: every listed field must be present;
# ``required`` fields must also be non-null. Unlisted fields are ignored.
ENTITY_FIELDS: dict[str, tuple[Field, ...]] = {
    "user": (
        _f("user_id", INT), _f("role_id", INT), _f("role_name"), _f("qa_id", INT),
        _f("manager_id", INT), _f("organisation_id", INT), _f("customer_id", INT),
        _f("is_active", BOOL), _f("first_name"), _f("last_name"), _f("email"),
        _f("date_joined"), _f("user_email"), _f("processes"), _f("empcode"),
        _f("user_mobile"), _f("tenure"), _f("bucket"), _f("status")),
    "client": (
        _f("client_id", INT, True), _f("organisation_id", INT, True), _f("client_first_name"),
        _f("client_last_name"), _f("client_language"), _f("client_email"), _f("client_mobile")),
    "organisation": (
        _f("organisation_id", INT, True), _f("organisation_name", STR, True),
        _f("organisation_email", STR, True), _f("organisation_mobile"),
        _f("organisation_address"), _f("organisation_city"), _f("organisation_country"),
        _f("organisation_pincode"), _f("organisation_state")),
    "product": (
        _f("product_name"), _f("product_id", INT), _f("organisation_id", INT), _f("category"),
        _f("description"), _f("owner"), _f("price")),
    "crm": (
        _f("customer_id", INT), _f("first_name"), _f("last_name"), _f("email"),
        _f("phone_number"), _f("DOB"), _f("gender"), _f("address"), _f("city"), _f("state"),
        _f("country"), _f("postal_code"), _f("customer_income", FLOAT),
        _f("preferred_language"), _f("total_spent", FLOAT), _f("social_profile"),
        _f("customer_since"), _f("customer_status"), _f("customer_churn")),
    "channel": (_f("channel_id", INT), _f("channel_name")),
}

# Texts a boolean field accepts (compared lower-cased).
TRUE_TEXTS = ("true", "yes", "t", "y", "1", "on")
FALSE_TEXTS = ("false", "no", "f", "n", "0", "off")

# Texts an integer field accepts: digits, with a sign, blanks around them or a zero fraction.
WHOLE_TEXT = r"^ *[+-]?\d+(\.0+)? *$"

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"
_REASON = {INT: "not an integer", FLOAT: "not a number", BOOL: "not a boolean", STR: "not a string"}


def _not_an_object() -> Column:
    """Remark for a line that has no usable record."""
    twice = F.get_json_object("line", "$").startswith("{")  # this reader takes the last of equal keys
    return F.when(twice, F.lit("line: a key occurs twice")).otherwise(F.lit("line: not a JSON object"))


def _rule_array(fields: tuple[Field, ...]) -> Column:
    return F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.kind).alias("kind"),
                              F.lit(f.required).alias("req")) for f in fields])


def _field_checks(rules: Column, m: Column) -> Column:
    """Per field rule: struct<problem, value> against the parsed record ``m``.

    ``value`` is the normalised text of an accepted value: digits for an int,
    a number text for a float, 'true'/'false' for a bool. The rule is built
    in small steps (each a ``transform`` over the previous step's structs),
    so every intermediate result is computed once and the plan stays small.
    """
    def step1(f):
        x = F.element_at(m, f["name"])
        return F.struct(f["name"].alias("name"), f["kind"].alias("kind"), f["req"].alias("req"),
                        x.isNull().alias("missing"), F.schema_of_variant(x).alias("t"),
                        F.variant_get(x, "$", "string").alias("s"))

    def step2(r):
        is_num = r["t"].rlike(_NUMERIC)
        num_txt = F.when(r["t"] == "STRING", F.trim(r["s"])).when(is_num, r["s"])
        return F.struct(r["name"].alias("name"), r["kind"].alias("kind"), r["req"].alias("req"),
                        r["missing"].alias("missing"), r["t"].alias("t"), r["s"].alias("s"),
                        is_num.alias("is_num"),
                        num_txt.try_cast("decimal(38,10)").alias("dec"),
                        num_txt.try_cast("double").alias("dbl"))

    def step3(r):
        t, s, dec, kind = r["t"], r["s"], r["dec"], r["kind"]
        low = F.lower(s)
        truthy = (((t == "BOOLEAN") & (s == "true")) | ((t == "STRING") & low.isin(*TRUE_TEXTS))
                  | (r["is_num"] & (dec == 1)))
        falsy = (((t == "BOOLEAN") & (s == "false")) | ((t == "STRING") & low.isin(*FALSE_TEXTS))
                 | (r["is_num"] & (dec == 0)))
        as_int = dec.try_cast("bigint")
        whole = r["is_num"] | s.rlike(WHOLE_TEXT)
        ok = (F.when(kind == INT, whole & dec.isNotNull() & (dec == F.floor(dec)) & as_int.isNotNull())
              .when(kind == FLOAT, r["dbl"].isNotNull())
              .when(kind == BOOL, truthy | falsy).otherwise(t == "STRING"))
        value = (F.when(kind == INT, as_int.cast("string"))
                 .when(kind == FLOAT, r["dbl"].cast("string"))
                 .when(kind == BOOL, F.when(truthy, F.lit("true")).when(falsy, F.lit("false")))
                 .otherwise(s))
        reason = (F.when(kind == INT, F.lit(_REASON[INT])).when(kind == FLOAT, F.lit(_REASON[FLOAT]))
                  .when(kind == BOOL, F.lit(_REASON[BOOL])).otherwise(F.lit(_REASON[STR])))
        problem = (F.when(r["missing"], F.concat(r["name"], F.lit(": missing")))
                   .when(t == "VOID", F.when(r["req"], F.concat(r["name"], F.lit(": null not allowed"))))
                   .when(~ok, F.concat(r["name"], F.lit(": "), reason)))
        return F.struct(problem.alias("problem"), F.when(ok & (t != "VOID"), value).alias("value"))

    return F.transform(F.transform(F.transform(rules, step1), step2), step3)


def _typed_value(text: Column, kind: str) -> Column:
    if kind == INT:
        return text.cast("bigint")
    if kind == FLOAT:
        return text.cast("double")
    if kind == BOOL:
        return text.cast("boolean")
    return text


def validate_entity_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Lines of one entity with ``valid``, ``remark`` and a typed ``record``.

    The line is parsed once into ``map<string, variant>`` (null unless the
    line is a JSON object) and one generic rule is applied to every field
    with a higher-order function; the per-field results are a column of
    their own, so the remark and the typed values read it instead of
    repeating the rule. remark is '' for a valid line.
    """
    fields = ENTITY_FIELDS[entity]
    m = F.try_variant_get(F.try_parse_json(F.col("line")), "$", "map<string,variant>")
    checked = lines.withColumn("_m", m).withColumn(
        "_chk", _field_checks(_rule_array(fields), F.col("_m")))
    field_remark = F.array_join(F.transform("_chk", lambda c: c["problem"]), "; ")
    remark = F.when(F.col("_m").isNull(), _not_an_object()).otherwise(field_remark)
    typed = F.struct(*[_typed_value(F.get(F.col("_chk"), i)["value"], f.kind).alias(f.name)
                       for i, f in enumerate(fields)])
    return (checked.withColumn("remark", remark)
            .withColumn("valid", F.col("remark") == "")
            .withColumn("record", typed).drop("_m", "_chk"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Lines of all entities in one pass: adds ``valid`` and ``remark``.

    The rule array is chosen per row by entity; an unknown entity is invalid.
    """
    m = F.try_variant_get(F.try_parse_json(F.col("line")), "$", "map<string,variant>")
    rules = F.lit(None).cast("array<struct<name:string,kind:string,req:boolean>>")
    for entity, fields in ENTITY_FIELDS.items():
        rules = F.when(F.col("entity") == entity, _rule_array(fields)).otherwise(rules)
    checked = (lines.withColumn("_m", m).withColumn("_rules", rules)
               .withColumn("_chk", _field_checks(F.col("_rules"), F.col("_m"))))
    remark = (F.when(F.col("_rules").isNull(), F.lit("entity: unknown"))
              .when(F.col("_m").isNull(), _not_an_object())
              .otherwise(F.array_join(F.transform("_chk", lambda c: c["problem"]), "; ")))
    return (checked.withColumn("remark", remark).withColumn("valid", F.col("remark") == "")
            .drop("_m", "_rules", "_chk"))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with remark) of a validated frame."""
    return df.filter("valid"), df.filter("NOT valid")
