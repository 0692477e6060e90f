"""Linear risk models as native column expressions: margin, probability, attributions.

A model here is an intercept and, per feature in order, a centre, a scale
and a weight: ``margin = intercept + sum_j w_j * ((x_j - c_j) / s_j)``.
Fixed models come from a long-form model table; a trained logistic model
has the same shape (centre and scale from the training scaler).  The
coefficients are inlined as literals, so scoring is a projection with no
join and stays inside generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.functions import sigmoid

# A model table is a handful of rows per model; refuse anything that is not.
MAX_MODEL_TABLE_ROWS = 10_000


@dataclass(frozen=True)
class LinearModel:
    model_id: str
    features: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float
    threshold: float = 0.5

    def terms(self):
        return zip(self.features, self.centers, self.scales, self.weights)


def load_linear_models(models: DataFrame) -> dict[str, LinearModel]:
    """All models of a long-form table ``(model_id, feature, position, center, scale, weight, intercept, threshold)``.

    The table is tiny and bounded (checked), so it is read to the driver once
    and its numbers become literals in the scoring expressions.
    """
    rows = (models.dropDuplicates(["model_id", "feature"])
            .select("model_id", "feature", "position", "center", "scale", "weight",
                    "intercept", "threshold")
            .limit(MAX_MODEL_TABLE_ROWS + 1).collect())
    if len(rows) > MAX_MODEL_TABLE_ROWS:
        raise ValueError(f"model table has more than {MAX_MODEL_TABLE_ROWS} rows")
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r["model_id"], []).append(r)
    out = {}
    for model_id, terms in sorted(by_model.items()):
        terms.sort(key=lambda r: r["position"])
        out[model_id] = LinearModel(
            model_id=model_id,
            features=tuple(r["feature"] for r in terms),
            centers=tuple(float(r["center"]) for r in terms),
            scales=tuple(float(r["scale"]) for r in terms),
            weights=tuple(float(r["weight"]) for r in terms),
            intercept=float(terms[0]["intercept"]),
            threshold=float(terms[0]["threshold"]),
        )
    return out


def load_linear_model(models: DataFrame, model_id: str = C.DEFAULT_MODEL_ID) -> LinearModel:
    found = load_linear_models(models.filter(F.col("model_id") == model_id))
    if model_id not in found:
        raise ValueError(f"model {model_id!r} is not in the model table")
    return found[model_id]


def standardized(model: LinearModel, j: int, value: Column | None = None) -> Column:
    """``(x_j - c_j) / s_j`` for the j-th feature (0-based)."""
    x = F.col(model.features[j]) if value is None else value
    return (x.cast("double") - F.lit(model.centers[j])) / F.lit(model.scales[j])


def term(model: LinearModel, j: int) -> Column:
    """``w_j * (x_j - c_j) / s_j``: the j-th feature's share of the margin."""
    return F.lit(model.weights[j]) * standardized(model, j)


def margin(model: LinearModel) -> Column:
    """Log-odds: the intercept plus every feature term, added in feature order."""
    out = F.lit(model.intercept)
    for j in range(len(model.features)):
        out = out + term(model, j)
    return out


def score(df: DataFrame, model: LinearModel) -> DataFrame:
    """Adds ``margin``, ``probability`` and ``prediction`` (probability >= threshold)."""
    scored = df.withColumn("margin", margin(model))
    scored = scored.withColumn("probability", sigmoid(F.col("margin")))
    return scored.withColumn(
        "prediction", F.when(F.col("probability") >= model.threshold, 1).otherwise(0))


def threshold_margin(t: float) -> float:
    """The margin at which the probability equals ``t``: ``ln(t / (1 - t))``."""
    return math.log(t / (1.0 - t))


def background_means(background: DataFrame, model: LinearModel) -> DataFrame:
    """One row: the mean standardized value of each feature over the background rows."""
    return background.agg(*[F.avg(standardized(model, j)).alias(f"_m{j}")
                             for j in range(len(model.features))])


def with_contributions(df: DataFrame, model: LinearModel, means: DataFrame) -> DataFrame:
    """Adds, per feature, its additive contribution ``w_j * (z_j - m_j)`` and the base value.

    For a linear model with independent features these are its exact Shapley
    values in log-odds; ``base_value + sum(contributions)`` is the margin.
    The background means are a one-row table, broadcast to every task.
    """
    joined = df.crossJoin(F.broadcast(means))
    base = F.lit(model.intercept)
    for j in range(len(model.features)):
        base = base + F.lit(model.weights[j]) * F.col(f"_m{j}")
    cols = {f"_c{j}": F.lit(model.weights[j]) * (standardized(model, j) - F.col(f"_m{j}"))
            for j in range(len(model.features))}
    cols["base_value"] = base
    return joined.withColumns(cols).drop(*[f"_m{j}" for j in range(len(model.features))])


def contributions_long(wide: DataFrame, model: LinearModel, key: str = C.ID) -> DataFrame:
    """One row per (key, feature): position, raw value, contribution, base value."""
    items = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(j + 1).alias("position"),
                 F.col(f).cast("double").alias("value"), F.col(f"_c{j}").alias("contribution"))
        for j, f in enumerate(model.features)])
    return wide.select(key, "base_value", F.inline(items)).select(
        key, "feature", "position", "value", "contribution", "base_value")


def waterfall(wide: DataFrame, model: LinearModel, key: str = C.ID) -> DataFrame:
    """Per row, contributions ordered by absolute size (ties by position) with a running total.

    The ordering and the running sum are computed inside each row's array, so
    the waterfall needs no shuffle however many rows are explained.
    """
    items = F.sort_array(F.array(*[
        F.struct((-F.abs(F.col(f"_c{j}"))).alias("k"), F.lit(j + 1).alias("position"),
                 F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                 F.col(f"_c{j}").alias("contribution"))
        for j, f in enumerate(model.features)]))
    exploded = (wide.select(key, "base_value", items.alias("_items"))
                .select(key, "base_value", "_items", F.posexplode("_items").alias("i", "item")))
    running = F.col("base_value") + F.aggregate(
        F.slice(F.col("_items"), 1, F.col("i") + 1), F.lit(0.0),
        lambda acc, x: acc + x["contribution"])
    return exploded.select(
        key, (F.col("i") + 1).alias("step"), F.col("item.feature").alias("feature"),
        F.col("item.value").alias("value"), F.col("item.contribution").alias("contribution"),
        running.alias("running_total"))


def top_positive_reasons(wide: DataFrame, model: LinearModel, n: int = 3) -> list[Column]:
    """The ``n`` features with the largest strictly positive contributions (ties by position)."""
    items = F.sort_array(F.array(*[
        F.struct((F.col(f"_c{j}") <= 0).alias("not_up"), (-F.col(f"_c{j}")).alias("k"),
                 F.lit(j + 1).alias("position"), F.lit(f).alias("feature"))
        for j, f in enumerate(model.features)]))
    out = []
    for i in range(1, n + 1):
        item = F.element_at(items, i)
        out.append(F.when(~item["not_up"], item["feature"]).alias(f"reason_{i}"))
    return out


def top_absolute_term(model: LinearModel) -> Column:
    """Struct (feature, contribution) of the term with the largest absolute value, ties by position."""
    best = F.greatest(*[
        F.struct(F.abs(term(model, j)).alias("a"), F.lit(-(j + 1)).alias("p"),
                 F.lit(f).alias("feature"), term(model, j).alias("contribution"))
        for j, f in enumerate(model.features)])
    return best
