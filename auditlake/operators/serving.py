"""Request scoring, assessment-screen profiles and request monitoring as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.functions import percent_text, round_half_even, safe_rate
from auditlake.operators import features as feat
from auditlake.operators import linear as lin


def response_fields(scored: DataFrame) -> list[Column]:
    """The service's response: 4-decimal score, class and label, decided on the unrounded probability."""
    high = F.col("prediction") == 1
    return [round_half_even(F.col("probability"), 4).alias("risk_score"), F.col("prediction"),
            F.when(high, F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("risk_label")]


def score_requests(valid: DataFrame, model: lin.LinearModel) -> DataFrame:
    """Score valid requests with a linear model, using the fields as sent."""
    scored = lin.score(valid, model)
    return scored.select("request_id", "client_id", *response_fields(scored))


def response_json(responses: DataFrame) -> DataFrame:
    """The JSON response body of each scored request."""
    body = F.to_json(F.struct("risk_score", "prediction", "risk_label"))
    return responses.select("request_id", body.alias("response"))


# Assessment screen: bounds of each input, in the order they are checked.
PROFILE_BOUNDS = [("age", 18, 70), ("priors_count14", 0, 50), ("juv_fel_count", 0, 20),
                  ("juv_misd_count", 0, 20)]
PROFILE_CHOICES = [("charge_degree", ("Felony", "Misdemeanor")), ("sex", ("Male", "Female"))]
# Charge degree codes on the assessment screen: felony 2, misdemeanour 1.
SCREEN_CHARGE_CODES = {"Felony": 2, "Misdemeanor": 1}


def profile_error() -> Column:
    """The first field that is NULL or out of bounds, in screen order; NULL when the form is valid."""
    err = None
    for name, lo, hi in PROFILE_BOUNDS:
        bad = ~F.coalesce(F.col(name).between(lo, hi), F.lit(False))
        err = F.when(bad, F.lit(name)) if err is None else err.when(bad, F.lit(name))
    for name, allowed in PROFILE_CHOICES:
        bad = ~F.coalesce(F.col(name).isin(*allowed), F.lit(False))
        err = err.when(bad, F.lit(name))
    return err


def profile_features(forms: DataFrame) -> DataFrame:
    """Forms with the nine model inputs derived as in the gold layer."""
    s = F.col
    return forms.withColumns({
        "is_juvenile_offender": feat.any_count_flag(s("juv_fel_count"), s("juv_misd_count")),
        "prior_crime_density": feat.clamped_rate(s("priors_count14"), s("age")),
        "high_prior_count": feat.threshold_flag(s("priors_count14")),
        "charge_severity_score": feat.ordinal_encode(s("charge_degree"), SCREEN_CHARGE_CODES),
        "sex_binary": feat.binary_encode(s("sex"), "Male"),
    })


def assess_profiles(forms: DataFrame, model: lin.LinearModel) -> DataFrame:
    """Bounds check, features, score and the single feature that drives each form's score most."""
    checked = profile_features(forms).withColumn("error", profile_error())
    scored = lin.score(checked, model).withColumn("_top", lin.top_absolute_term(model))
    ok = F.col("error").isNull()
    return scored.select(
        "form_id", "error",
        F.when(ok, F.col("probability")).alias("probability"),
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.when(F.col("prediction") == 1, F.lit("HIGH")).otherwise(F.lit("LOW")))
        .alias("risk_label"),
        F.when(ok, F.col("_top.feature")).alias("top_feature"),
        F.when(ok, F.col("_top.contribution")).alias("top_contribution"))


def explained_profiles(valid: DataFrame, model: lin.LinearModel, means: DataFrame) -> DataFrame:
    """One row per valid form and feature: its contribution to the log-odds, with the form's score.

    ``base_value`` plus a form's contributions is its log-odds; ``means`` are the model's background.
    """
    scored = lin.score(profile_features(valid), model)
    wide = lin.with_contributions(scored, model, means)
    items = F.array(*[F.struct(F.lit(j + 1).alias("position"), F.lit(f).alias("feature"),
                               F.col(f).cast("double").alias("value"), F.col(f"_c{j}").alias("contribution"))
                      for j, f in enumerate(model.features)])
    return wide.select("form_id", "base_value", "probability", "prediction", F.inline(items)).select(
        "form_id", "position", "feature", "value", "contribution", "base_value", "probability",
        percent_text(F.col("probability")).alias("risk_percent"),
        F.when(F.col("prediction") == 1, "HIGH").otherwise("LOW").alias("risk_label"))


def switch_impact(valid: DataFrame, old: lin.LinearModel, new: lin.LinearModel, group: str = "client_id") -> DataFrame:
    """Per group: decisions that go up or down when ``new`` replaces ``old``, and both mean scores."""
    both = lin.score(valid, old).withColumnsRenamed({"probability": "_old", "prediction": "_old_high"})
    both = lin.score(both, new).select(group, "_old", "_old_high", "probability", "prediction")
    change = F.col("prediction") - F.col("_old_high")
    return both.groupBy(group).agg(
        F.count("*").alias("n_requests"), F.count_if(change > 0).alias("n_raised"),
        F.count_if(change < 0).alias("n_lowered"), F.avg("_old").alias("mean_old"),
        F.avg("probability").alias("mean_new"))


def iso_week_start(moment: Column) -> Column:
    """The Monday of a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")
    # Day 0, 1970-01-01, was a Thursday.
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))


def feature_consistency(valid: DataFrame, group: str = "client_id") -> DataFrame:
    """Per client: valid requests whose derived fields disagree with the raw fields."""
    s = F.col
    exp_juv = feat.any_count_flag(s("juv_fel_count"), s("juv_misd_count"))
    exp_high = feat.threshold_flag(s("priors_count14"))
    exp_density = feat.clamped_rate(s("priors_count14"), s("age"))
    sent = s("prior_crime_density")
    bad_density = F.when(exp_density == 0, F.abs(sent) > 1e-12) \
        .otherwise(F.abs(sent - exp_density) > F.lit(1e-9) * F.abs(exp_density))
    bad_juv = s("is_juvenile_offender") != exp_juv
    bad_high = s("high_prior_count") != exp_high
    return valid.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_valid"), F.count_if(bad_juv).alias("bad_juvenile"),
        F.count_if(bad_high).alias("bad_high_prior"), F.count_if(bad_density).alias("bad_density"),
        F.count_if(bad_juv | bad_high | bad_density).alias("n_inconsistent"))


def population_stability(reference: DataFrame, current: DataFrame, features: Sequence[str] = C.FEATURES,
                         bins: int = 10, floor: float = 0.0001) -> DataFrame:
    """PSI of each feature between a reference and a current population.

    Bins are equal-width over the reference range (values outside go to the
    end bins; a constant reference puts everything in bin 1).  Both sides
    are reduced to counts per (feature, bin) before they meet, so the join
    is between two tables of at most ``features * bins`` rows.
    """
    def long(df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                          for f in features])
        return df.select(F.inline(pairs)).filter(F.col("x").isNotNull())

    ref, cur = long(reference), long(current)
    ranges = ref.groupBy("feature").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))

    def binned(df: DataFrame, side: str) -> DataFrame:
        j = df.join(F.broadcast(ranges), "feature")
        width = F.col("_hi") - F.col("_lo")
        # Clamped before rounding: any finite number has a bin, however large.
        place = F.least(F.greatest((F.col("x") - F.col("_lo")) * F.lit(float(bins)) / width, F.lit(0.0)),
                        F.lit(float(bins - 1)))
        b = F.when(width == 0, 1).otherwise(F.floor(place) + 1).cast("int")
        return j.groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias(f"n_{side}"))

    grid = ranges.select("feature", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    both = (grid.join(binned(ref, "ref"), ["feature", "bin"], "left")
            .join(binned(cur, "cur"), ["feature", "bin"], "left")
            .fillna(0, ["n_ref", "n_cur"]))
    totals = both.groupBy("feature").agg(F.sum("n_ref").alias("n_reference"),
                                         F.sum("n_cur").alias("n_current"))
    shares = both.join(totals, "feature")
    r = F.when(safe_rate(F.col("n_ref"), F.col("n_reference")) == 0, F.lit(floor)).otherwise(
        safe_rate(F.col("n_ref"), F.col("n_reference")))
    c = F.when(safe_rate(F.col("n_cur"), F.col("n_current")) == 0, F.lit(floor)).otherwise(
        safe_rate(F.col("n_cur"), F.col("n_current")))
    return shares.groupBy("feature", "n_reference", "n_current").agg(
        F.sum((c - r) * F.log(c / r)).alias("psi")).select(
        "feature", F.col("n_reference").cast("bigint"), F.col("n_current").cast("bigint"), "psi")


def score_quantiles(scored: DataFrame, group: str = "client_id", accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the probability per group (rank error <= n / accuracy)."""
    q = F.percentile_approx("probability", [0.5, 0.9, 0.99], accuracy)
    agg = scored.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def distinct_profiles(valid: DataFrame, fields: Sequence[str] = C.FEATURES,
                      group: str = "client_id", lg_config_k: int = 14) -> DataFrame:
    """Approximate number of distinct input tuples per group, from mergeable HLL sketches.

    The DataSketches HLL sketch keeps exact coupons while a group is small
    and switches to registers as it grows (about 0.8% error at
    ``lg_config_k=14``), so small clients are counted exactly and large ones
    cheaply; partial sketches combine map-side, so one very busy client is
    not a hot spot.
    """
    profile = F.xxhash64(*[F.col(f) for f in fields])
    agg = valid.groupBy(group).agg(F.count(F.lit(1)).alias("n_valid"),
                                   F.hll_sketch_agg(profile, lg_config_k).alias("_sketch"))
    return agg.select(group, "n_valid", F.hll_sketch_estimate("_sketch").alias("distinct_profiles"))
