"""Training the three classifiers with MLlib, saving them and logging runs.

The fitted logistic model is one ``PipelineModel``: a SQL stage that
standardizes the raw features with the training scaler's constants, a
vector assembler and the logistic regression.  Saving it therefore saves
the scaler with the coefficients, and loading it by run id gives a model
that scores raw requests directly.  Runs are rows appended to a Parquet
run log (parameters and metrics as maps).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake import config as C
from auditlake.operators.linear import LinearModel, standardized
from auditlake.storage import path_exists

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_path", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])


def training_layout(df: DataFrame, key: str | Sequence[str] = C.ID, partitions: int = 16) -> DataFrame:
    """Lay a training input out by a hash of its key, in key order within each partition.

    MLlib draws bootstrap samples and initial states per partition, so the same
    seed gives the same model only if partition contents and order are fixed.  The
    number of partitions is a setting of the fit, like the seed: it depends on
    neither the data's size nor the cluster.  Raise it for large inputs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def training_profiles(train: DataFrame, features: Sequence[str], label: str, weight_col: str | None = None,
                      shares: int = 1, key: str = C.ID) -> DataFrame:
    """Training rows that agree in features, label and weight, as one row with their total ``weight``.

    A weighted fit gives the same model for such a row as for the rows it stands for.  The
    features are whole years, counts and flags, so profiles grow in number far more slowly
    than rows do, and a fit that passes over its input hundreds of times reads much less.
    Features of any other kind just stay one row each.

    A fit that draws rows at random would draw all rows of a profile together.  With
    ``shares`` above 1 each profile is divided by a hash of ``key`` into up to that many
    rows, which are drawn independently.
    """
    given = F.lit(1.0) if weight_col is None else F.col(weight_col).cast("double")
    share = F.pmod(F.xxhash64(key), F.lit(shares)).cast("int") if shares > 1 else F.lit(0)
    rows = train.select(*features, F.col(label).cast("double").alias(label), given.alias("_each"), share.alias("_share"))
    same = [*features, label, "_each", "_share"]
    # Multiplied, not added up: the total doesn't depend on the order of the rows.
    profiles = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("_n")).withColumn("weight", F.col("_each") * F.col("_n"))
    return training_layout(profiles, same).select(*features, label, "weight")


def _double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def scaler_statement(scaler_rows: list, prefix: str = "z_") -> str:
    """SQL of a stage adding ``z_<feature> = (feature - mean) / scale`` with the fitted constants."""
    terms = [f"(CAST(`{r['feature']}` AS DOUBLE) - {_double_literal(r['mean'])}) / "
             f"{_double_literal(r['scale'])} AS `{prefix}{r['feature']}`" for r in scaler_rows]
    return "SELECT *, " + ", ".join(terms) + " FROM __THIS__"


def fit_logistic(train: DataFrame, scaler: DataFrame, weight_col: str = "weight",
                 label: str = C.LABEL, features: list[str] = C.FEATURES,
                 max_iter: int = 1000, tol: float = 1e-12) -> PipelineModel:
    """Balanced L2 logistic regression on standardized features.

    Minimizes ``0.5 * |b|^2 + sum_i w_i * logloss_i`` (intercept unpenalized).
    MLlib minimizes ``sum_i w_i logloss_i / sum_i w_i + regParam / 2 * |b|^2``,
    so ``regParam = 1 / sum_i w_i``; balanced weights sum to the number of
    training rows.  ``standardization=False`` because the inputs are already
    standardized with the population scaler.
    """
    scaler_rows = sorted(scaler.collect(), key=lambda r: r["position"])  # nine rows
    weight_sum = train.agg(F.sum(weight_col)).first()[0]
    stages = [
        SQLTransformer(statement=scaler_statement(scaler_rows)),
        VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="z"),
        LogisticRegression(featuresCol="z", labelCol=label, weightCol="weight",
                           regParam=1.0 / weight_sum, elasticNetParam=0.0, standardization=False,
                           fitIntercept=True, maxIter=max_iter, tol=tol),
    ]
    return Pipeline(stages=stages).fit(training_profiles(train, features, label, weight_col))


def logistic_as_linear(model: PipelineModel, scaler: DataFrame,
                       features: list[str] = C.FEATURES, model_id: str = "logistic") -> LinearModel:
    """The fitted pipeline as a ``LinearModel`` (scaler centre/scale, coefficients, intercept)."""
    lr = model.stages[-1]
    rows = sorted(scaler.collect(), key=lambda r: r["position"])
    return LinearModel(model_id=model_id, features=tuple(features),
                       centers=tuple(float(r["mean"]) for r in rows),
                       scales=tuple(float(r["scale"]) for r in rows),
                       weights=tuple(float(w) for w in lr.coefficients.toArray()),
                       intercept=float(lr.intercept), threshold=0.5)


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [("intercept", model.intercept)] + list(zip(model.features, model.weights))
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_random_forest(train: DataFrame, weight_col: str = "weight", label: str = C.LABEL,
                      features: list[str] = C.FEATURES, num_trees: int = 200, max_depth: int = 10,
                      seed: int = C.SPLIT_SEED, max_bins: int = 128,
                      min_leaf_rows: int = 5, shares: int = 16) -> PipelineModel:
    """Class-weighted random forest on unscaled features (sqrt of the features tried per split).

    Leaves keep at least ``min_leaf_rows`` rows: on these noisy labels fully
    grown depth-10 trees memorize the training rows and rank held-out rows
    barely better than chance.  Each tree draws its rows with replacement; rows
    with equal features are drawn in up to ``shares`` lots.
    """
    stages = [VectorAssembler(inputCols=features, outputCol="x"),
              RandomForestClassifier(featuresCol="x", labelCol=label, weightCol="weight",
                                     numTrees=num_trees, maxDepth=max_depth,
                                     featureSubsetStrategy="sqrt", seed=seed, maxBins=max_bins,
                                     minInstancesPerNode=min_leaf_rows)]
    return Pipeline(stages=stages).fit(training_profiles(train, features, label, weight_col, shares))


def fit_gradient_boosting(train: DataFrame, label: str = C.LABEL, features: list[str] = C.FEATURES,
                          rounds: int = 200, step: float = 0.1, max_depth: int = 4,
                          seed: int = C.SPLIT_SEED, max_bins: int = 128,
                          min_leaf_rows: int = 100) -> PipelineModel:
    """Unweighted boosted trees on unscaled features.

    Leaves keep at least ``min_leaf_rows`` rows, at every data size: 200 rounds of
    depth-4 trees otherwise spend their later rounds fitting label noise.  On a table
    of a few hundred rows that leaves hardly any splits.  Boosting rounds are
    sequential; MLlib checkpoints every 10 rounds to the session's checkpoint folder
    so the lineage stays short.
    """
    # A profile weighs as much as it has rows, so the leaf minimum is a weight, given as a share of
    # all rows.  Half a row less keeps rounding from refusing a leaf of exactly that many.
    least = (min_leaf_rows - 0.5) / max(train.count(), 1)
    splits = least < 0.5  # with fewer rows than two leaves need, a tree is a single leaf
    stages = [VectorAssembler(inputCols=features, outputCol="x"),
              GBTClassifier(featuresCol="x", labelCol=label, weightCol="weight", maxIter=rounds, stepSize=step,
                            maxDepth=max_depth if splits else 0, seed=seed, maxBins=max_bins, checkpointInterval=10,
                            minWeightFractionPerNode=least if splits else 0.0)]
    return Pipeline(stages=stages).fit(training_profiles(train, features, label))


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability_1`` (probability of label 1) and ``prediction`` (probability >= 0.5)."""
    out = model.transform(df)
    p1 = vector_to_array("probability")[1]
    keep = [c for c in df.columns]
    return out.select(*keep, p1.alias("probability_1")).withColumn(
        "prediction", F.when(F.col("probability_1") >= 0.5, 1).otherwise(0))


@dataclass
class RunLog:
    """Append-only run records under ``root``: parameters, metrics and the saved model's path."""

    spark: SparkSession
    root: str
    experiment: str = "risk_models"

    @property
    def path(self) -> str:
        return f"{self.root}/run_log"

    def log(self, run_name: str, params: dict, metrics: dict, model: PipelineModel | None,
            run_id: str | None = None, linear: LinearModel | None = None, train: DataFrame | None = None) -> str:
        """Save a model, then append its run; returns the run id, a new one unless given.

        A linear model's terms are saved beside it, with the means of its standardized
        features over the ``train`` rows.  The run counts only once its row is written,
        so that a job stopped half-way leaves no run behind.
        """
        run_id = run_id or uuid.uuid4().hex
        model_path = f"{self.root}/models/{run_id}-{uuid.uuid4().hex[:8]}"
        if linear is not None:
            linear_terms(train, linear).write.mode("overwrite").parquet(f"{model_path}-terms")
        if model is not None:
            model.write().overwrite().save(model_path)
        row = self.spark.createDataFrame(
            [(self.experiment, run_id, run_name, {k: str(v) for k, v in params.items()},
              {k: float(v) for k, v in metrics.items() if v is not None},
              model_path if model is not None else None)],
            "experiment string, run_id string, run_name string, params map<string,string>, "
            "metrics map<string,double>, model_path string")
        row.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(self.path)
        return run_id

    def runs(self) -> DataFrame:
        """All logged runs (none before the first)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)

    def has(self, run_id: str) -> bool:
        return not self.runs().filter(F.col("run_id") == run_id).isEmpty()

    def _model_path(self, run_id: str) -> str:
        found = self.runs().filter(F.col("run_id") == run_id).select("model_path").limit(1).collect()
        if not found or found[0][0] is None:
            raise ValueError(f"run {run_id!r} has no saved model")
        return found[0][0]

    def load_model(self, run_id: str) -> PipelineModel:
        """The model saved by ``run_id`` (one run-log row is read)."""
        return PipelineModel.load(self._model_path(run_id))

    def load_linear(self, run_id: str) -> tuple[LinearModel, DataFrame]:
        """A saved linear model with its scaler, and its one-row table of background means."""
        terms = self.spark.read.parquet(f"{self._model_path(run_id)}-terms").orderBy("position").collect()
        model = LinearModel(run_id, *(tuple(t[c] for t in terms) for c in ("feature", "center", "scale", "weight")),
                            intercept=terms[0]["intercept"], threshold=terms[0]["threshold"])
        means = self.spark.createDataFrame([[t["background"] for t in terms]],
                                           ", ".join(f"_m{j} double" for j in range(len(terms))))
        return model, means


def linear_terms(train: DataFrame, model: LinearModel) -> DataFrame:
    """One row per feature of a linear model, in the form of a model table, with its mean over ``train``."""
    means = train.agg(*[F.avg(standardized(model, j)).alias(f"_m{j}") for j in range(len(model.features))])
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(j + 1).alias("position"), F.lit(c).alias("center"),
                     F.lit(s).alias("scale"), F.lit(w).alias("weight"), F.lit(model.intercept).alias("intercept"),
                     F.lit(model.threshold).alias("threshold"), F.col(f"_m{j}").alias("background"))
            for j, (f, c, s, w) in enumerate(model.terms())]
    return means.select(F.inline(F.array(*rows)))
