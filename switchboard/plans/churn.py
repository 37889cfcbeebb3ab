"""Churn probability of CRM customers, learned from the customer_churn label.

Features come from the current typed customer records: account status,
tenure, money spent and age. Names and contact fields are not used; gender,
language, income and location were left out because they carried no signal
and only added noise to the fit. Training uses customers with ``customer_id % 5 <> 0``; the others are
held out. The fitted pipeline is saved in the run's store; every customer is
scored. Training and scoring are Spark ML stages, so both are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import scd2
from switchboard.plans import dimensions as D
from switchboard.sources import landing as L
from switchboard.store import Store

CATEGORICAL = ("customer_status",)
NUMERIC = ("tenure_days", "total_spent", "age_years")
# Reference day for age and tenure, so scores do not drift with the clock.
REFERENCE_DAY = "2025-01-01"


def features(customers: DataFrame) -> DataFrame:
    ref = F.to_date(F.lit(REFERENCE_DAY))
    return customers.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.datediff(ref, F.to_date("customer_since")).cast("double").alias("tenure_days"),
        F.col("total_spent").cast("double").alias("total_spent"),
        (F.datediff(ref, F.col("DOB")) / 365.25).alias("age_years"),
        F.when(F.lower(F.trim("customer_churn")) == "yes", 1.0)
        .when(F.lower(F.trim("customer_churn")) == "no", 0.0).alias("label"),
        (F.col("customer_id") % 5 == 0).alias("holdout"))


def pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC],
                          outputCol="raw_features", handleInvalid="keep")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*idx, ohe, imp, vec, scale, lr])


def churn_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = Store.for_job(spark, "churn_score")
    dim = D.history(L.read_landing(spark, tables_dir), D.CRM, store)
    data = store.write("features", features(scd2.active(dim).select(*D.CRM.column_names)))
    train = data.filter(~F.col("holdout") & F.col("label").isNotNull())
    model = pipeline().fit(train)
    model.write().save(store.path("model"))
    fitted = PipelineModel.load(store.path("model"))
    scored = fitted.transform(data).select(
        F.col("customer_id").cast("bigint"),
        vector_to_array("probability")[1].alias("churn_probability"), "holdout")
    return store.write("scores", scored)
