"""Model-based what-if analyses, answered for every segment and request at once.

Fitted models are rows of a model table; requests are rows of a scenario table.
A what-if is a join of the two plus column arithmetic, so scoring a new request
is a batch job rather than a call per segment.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.parse import safe_div
from staffcast.operators import models as M
from staffcast.operators.features import DISPLAY_NAMES, FEATURES, KEYS, feature_matrix
from staffcast.operators.segments import segment_medians, zero_filled
from staffcast.operators.windows import SEGMENT_KEYS

SERVICE_LEVEL_FEATURES = ["q2", "abn_pct"]
REQUIREMENT_FEATURES = ["q2", "abn_pct", "occ_assumption", "staffing", "volume", "occupancy"]
KPI_FEATURES = ["missed", "calls", "demand", "aht"]
KPI_TARGETS = ["met", "q2", "abn_pct"]
DEMAND_MODEL_COLUMNS = [
    "met", "q2", "aht", "demand", "occ_assumption", "requirement", "staffing", "occupancy", "staffing_diff", "abn_pct",
]
SCALER_FEATURES = ["q2", "abn_pct", "occ_assumption", "staffing", "demand", "occupancy"]
Q2_DELTAS = [-2, -1, 0, 1, 2]
VOLUME_PCTS = [5, 10, 15, 20, 25]
SWEEP_PCTS = [-10, -5, 0, 5, 10]
DEFAULT_OCC_ASSUMPTION = 0.8


def with_scenarios(left: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every row of ``left`` paired with every scenario row: each request is answered for each segment.

    ``left`` is a small table in one or two files that yields many rows here, so it is dealt out to all cores first.
    """
    cores = left.sparkSession.sparkContext.defaultParallelism
    return left.repartition(cores).crossJoin(F.broadcast(scenarios))


def _explode_ints(name: str, values: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(v) for v in values])).alias(name)


# ---------------------------------------------------------------- service level


def service_level_rows(dm: DataFrame) -> DataFrame:
    return M.holdout_split(zero_filled(dm))


def fit_with_holdout(rows: DataFrame, features: list[str], target: str, keys: list[str]) -> DataFrame:
    """Fit on ``train`` rows and attach test MAE and R^2 plus split sizes."""
    model = M.fit_ols(rows.where(F.col("split") == "train"), features, target, keys)
    counts = rows.groupBy(*keys).agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    scored = rows.where(F.col("split") == "test").join(model.select(*keys, "intercept", "coef"), keys).select(
        *keys,
        F.col(target).alias("y"),
        M.linear_prediction(F.col("intercept"), F.col("coef"), features).alias("y_hat"),
    )
    metrics = M.evaluate(scored, keys).select(*keys, F.col("mae").alias("mae_test"), F.col("r2").alias("r2_test"))
    return (
        model.join(counts, keys)
        .join(metrics, keys, "left")
        .select(*keys, "n_train", "n_test", "intercept", "coef", "mae_test", "r2_test")
    )


def _fmt(c: Column) -> Column:
    return F.format_string("%.4f", c)


def service_level_model(dm: DataFrame) -> DataFrame:
    """Per segment: ``met ~ q2 + abn_pct`` on a holdout split, with test MAE and R^2."""
    fitted = fit_with_holdout(service_level_rows(dm), SERVICE_LEVEL_FEATURES, "met", SEGMENT_KEYS)
    equation = F.concat(
        F.lit("met = "), _fmt(F.col("intercept")), F.lit(" + "), _fmt(F.col("coef")[0]), F.lit("*q2 + "),
        _fmt(F.col("coef")[1]), F.lit("*abn_pct"),
    )
    return fitted.select(
        *SEGMENT_KEYS, "n_train", "n_test", "intercept",
        F.col("coef")[0].alias("coef_q2"), F.col("coef")[1].alias("coef_abn"),
        "mae_test", "r2_test", equation.alias("equation"),
    )


def service_level_what_if(models: DataFrame, requests: DataFrame) -> DataFrame:
    """Predicted service level per segment, request and queue-time delta, not clamped."""
    reqs = requests.select("request_id", F.col("q2").alias("req_q2"), "abn_pct", _explode_ints("q2_delta", Q2_DELTAS))
    grid = with_scenarios(models.select(*SEGMENT_KEYS, "intercept", "coef_q2", "coef_abn"), reqs)
    q2 = F.col("req_q2") + F.col("q2_delta")
    pred = F.col("intercept") + F.col("coef_q2") * q2 + F.col("coef_abn") * F.col("abn_pct")
    return grid.select(
        *SEGMENT_KEYS, "request_id", F.col("q2_delta").cast("int").alias("q2_delta"), q2.alias("q2"), "abn_pct",
        F.bround(pred, 4).alias("predicted_met"),
    )


# ---------------------------------------------------------------- requirement


def requirement_rows(dm: DataFrame) -> DataFrame:
    """Both training forms: ``demand`` (all rows) and ``calls`` (complete rows only)."""
    demand_form = zero_filled(dm).withColumn("form", F.lit("demand")).withColumn("volume", F.col("demand"))
    complete = dm.where(F.col("requirement").isNotNull() & F.col("staffing").isNotNull() & F.col("demand").isNotNull())
    calls_form = zero_filled(complete).withColumn("form", F.lit("calls")).withColumn("volume", F.col("calls"))
    both = demand_form.unionByName(calls_form)
    return M.holdout_split(both, keys=[*SEGMENT_KEYS, "form"])


def requirement_model(dm: DataFrame) -> DataFrame:
    """Per segment and form: ``requirement`` on six drivers, with test MAE and R^2."""
    return fit_with_holdout(requirement_rows(dm), REQUIREMENT_FEATURES, "requirement", [*SEGMENT_KEYS, "form"])


def requirement_what_if(dm: DataFrame, models: DataFrame, requests: DataFrame) -> DataFrame:
    """Predicted FTEs at requested inputs, with volume and assumption sensitivities.

    Staffing, volume and occupancy sit at the segment's medians.
    """
    med = segment_medians(dm).select(
        *SEGMENT_KEYS,
        F.col("demand").alias("m_demand"), F.col("occ_assumption").alias("m_occ"),
        F.col("staffing").alias("m_staffing"), F.col("occupancy").alias("m_occupancy"),
    )
    demand_models = models.where(F.col("form") == "demand").select(*SEGMENT_KEYS, "intercept", "coef")
    kinds = (
        [("point", 0.0)] + [("volume", float(p)) for p in VOLUME_PCTS] + [("assumption", float(p)) for p in SWEEP_PCTS]
    )
    grid_kinds = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pct")) for k, p in kinds])
    ).alias("g")
    reqs = requests.select(
        "request_id", "q2", "abn_pct",
        F.coalesce("occ_assumption", F.lit(DEFAULT_OCC_ASSUMPTION)).alias("req_occ"), grid_kinds,
    ).select("request_id", "q2", "abn_pct", "req_occ", "g.kind", "g.pct")
    base = demand_models.join(med, SEGMENT_KEYS)
    grid = with_scenarios(base, reqs)
    factor = 1 + F.col("pct") / 100.0
    volume = F.when(F.col("kind") == "volume", F.col("m_demand") * factor).otherwise(F.col("m_demand"))
    occ = F.when(F.col("kind") == "assumption", F.col("m_occ") * factor).otherwise(F.col("req_occ"))
    x = grid.select(
        *SEGMENT_KEYS, "request_id", "kind", "pct", "intercept", "coef", "q2", "abn_pct",
        occ.alias("occ_assumption"), F.col("m_staffing").alias("staffing"), volume.alias("volume"),
        F.col("m_occupancy").alias("occupancy"),
    )
    pred = M.linear_prediction(F.col("intercept"), F.col("coef"), REQUIREMENT_FEATURES)
    return x.select(
        *SEGMENT_KEYS, "request_id", "kind", "pct", "volume", "occ_assumption",
        pred.try_cast("long").alias("predicted_fte"),
    )


def requirement_scoring(dm: DataFrame, models: DataFrame) -> DataFrame:
    """Every zero-filled datamart day scored by each form of its segment's model."""
    filled = zero_filled(dm)
    joined = filled.join(models.select(*SEGMENT_KEYS, "form", "intercept", "coef"), SEGMENT_KEYS)
    volume = F.when(F.col("form") == "demand", F.col("demand")).otherwise(F.col("calls"))
    pred = M.linear_prediction(F.col("intercept"), F.col("coef"), REQUIREMENT_FEATURES)
    return (
        joined.withColumn("volume", volume)
        .withColumn("predicted", pred)
        .select(*KEYS, "form", "requirement", "predicted", (F.col("requirement") - F.col("predicted")).alias("residual"))
    )


def kpi_impact(dm: DataFrame, models: DataFrame) -> DataFrame:
    """Required FTEs when median calls, queue time and abandon rate move together."""
    med = segment_medians(dm)
    calls_models = models.where(F.col("form") == "calls").select(*SEGMENT_KEYS, "intercept", "coef")
    rows = calls_models.join(med, SEGMENT_KEYS).select(
        *SEGMENT_KEYS, "intercept", "coef",
        F.col("calls").alias("m_calls"), F.col("q2").alias("m_q2"), F.col("abn_pct").alias("m_abn"),
        "occ_assumption", F.col("staffing").alias("m_staffing"), "occupancy",
        _explode_ints("pct", SWEEP_PCTS),
    )
    factor = 1 + F.col("pct") / 100.0
    x = rows.select(
        "*",
        (F.col("m_calls") * factor).alias("calls"),
        (F.col("m_q2") * factor).alias("q2"),
        (F.col("m_abn") * factor).alias("abn_pct"),
        F.col("m_staffing").alias("staffing"),
    ).withColumn("volume", F.col("calls"))
    pred = M.linear_prediction(F.col("intercept"), F.col("coef"), REQUIREMENT_FEATURES)
    cpf = F.when(F.col("m_staffing") == 0, F.lit(0.0)).otherwise(F.col("calls") / F.col("m_staffing"))
    return x.select(
        *SEGMENT_KEYS, F.col("pct").cast("int").alias("pct"), "calls", "q2", "abn_pct",
        pred.alias("predicted_fte"), cpf.alias("calls_per_fte"),
    )


def calls_per_fte_sweep(dm: DataFrame) -> DataFrame:
    """Median calls per FTE if median staffing moved by -10..+10 percent."""
    med = segment_medians(dm).select(*SEGMENT_KEYS, "calls", "staffing", _explode_ints("pct", SWEEP_PCTS))
    staffing = F.col("staffing") * (1 + F.col("pct") / 100.0)
    return med.select(
        *SEGMENT_KEYS, F.col("pct").cast("int").alias("pct"), staffing.alias("staffing"),
        F.when(staffing == 0, F.lit(0.0)).otherwise(F.col("calls") / staffing).alias("calls_per_fte"),
    )


# ---------------------------------------------------------------- demand model and period forecast


def complete_days(dm: DataFrame) -> DataFrame:
    """Datamart rows with every measure that the demand model asks for."""
    return dm.dropna(subset=DEMAND_MODEL_COLUMNS)


def demand_model_rows(dm: DataFrame) -> DataFrame:
    return M.time_split(complete_days(dm))


def demand_requirement_model(dm: DataFrame) -> DataFrame:
    """Per segment: ``requirement ~ a + b * z(demand)`` on a time split; R^2 and MSE both sides."""
    rows = demand_model_rows(dm)
    scaler = M.fit_scaler(rows.where(F.col("split") == "train"), ["demand"]).select(*SEGMENT_KEYS, "mean", "scale")
    z = rows.join(scaler, SEGMENT_KEYS).withColumn("z", (F.col("demand") - F.col("mean")) / F.col("scale"))
    model = M.fit_ols(z.where(F.col("split") == "train"), ["z"], "requirement")
    scored = z.join(model.select(*SEGMENT_KEYS, "intercept", "coef"), SEGMENT_KEYS).select(
        *SEGMENT_KEYS, "split", F.col("requirement").alias("y"),
        (F.col("intercept") + F.col("coef")[0] * F.col("z")).alias("y_hat"),
    )
    metrics = M.evaluate(scored, [*SEGMENT_KEYS, "split"])
    wide = metrics.groupBy(*SEGMENT_KEYS).agg(
        *[
            F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{m}_{s}")
            for s in ("train", "test")
            for m in ("n", "r2", "mse")
        ]
    )
    return (
        model.join(scaler, SEGMENT_KEYS)
        .join(wide, SEGMENT_KEYS, "left")
        .select(
            *SEGMENT_KEYS,
            F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
            F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
            "mean", "scale", F.col("intercept").alias("a"), F.col("coef")[0].alias("b"),
            "r2_train", "r2_test", "mse_train", "mse_test",
        )
    )


def period_starts(date: str) -> dict[str, Column]:
    """The first day of the Monday-Sunday week, calendar month and calendar year that hold a date."""
    d = F.col(date)
    return {"weekly": F.date_sub(d, F.weekday(d)), "monthly": F.trunc(d, "month").cast("date"), "yearly": F.trunc(d, "year").cast("date")}


def request_periods(requests: DataFrame) -> DataFrame:
    """Each valid request with the first and last day of its period."""
    starts = period_starts("on_date")
    start = F.coalesce(*(F.when(F.col("period") == kind, day) for kind, day in starts.items()))
    end = F.when(F.col("period") == "weekly", F.date_add("start", 6)).when(F.col("period") == "monthly", F.last_day("start"))
    valid = requests.where(F.col("period").isin(*starts)).select("request_id", "period", "demand_pct", start.alias("start"))
    return valid.withColumn("end", end.when(F.col("period") == "yearly", F.make_date(F.year("start"), F.lit(12), F.lit(31))))


def daily_forecast(dm: DataFrame, models: DataFrame, requests: DataFrame) -> DataFrame:
    """The demand model's forecast for every segment and day of the requested periods, beside the actual requirement."""
    asked = with_scenarios(models.select(*SEGMENT_KEYS, "mean", "scale", "a", "b"), request_periods(requests))
    days = asked.withColumn("date", F.explode(F.sequence("start", "end")))
    # Each part of the datamart is held in memory for its days, so the many rows asked for need no sorting.
    actual = dm.select(*KEYS, "demand", "requirement").hint("shuffle_hash")
    days = days.join(actual, KEYS, "left").withColumn("demand", F.coalesce("demand", F.lit(0.0)))
    days = days.withColumn("new_demand", F.col("demand") * (1 + F.col("demand_pct") / 100.0))
    return days.select(
        *SEGMENT_KEYS, "request_id", "date", "demand", "new_demand", F.expr("a + b * (new_demand - mean) / scale").alias("predicted_fte"),
        F.col("requirement").alias("actual_requirement"),
    )


def period_totals(dm: DataFrame) -> DataFrame:
    """Each segment's days, demand and requirement summed up by week, month and year."""
    kinds = F.explode(F.array(*(F.struct(F.lit(kind).alias("period"), day.alias("start")) for kind, day in period_starts("date").items())))
    return dm.select(*SEGMENT_KEYS, "demand", "requirement", kinds.alias("p")).groupBy(*SEGMENT_KEYS, "p.period", "p.start").agg(
        F.count(F.lit(1)).alias("with_data"), F.count("demand").alias("with_demand"), F.sum("demand").alias("demand"), F.avg("requirement").alias("requirement")
    )


def period_forecast(dm: DataFrame, models: DataFrame, requests: DataFrame) -> DataFrame:
    """Forecast FTEs over a requested period per segment, against actuals.

    Days without data count with demand 0. The model is linear, so the mean
    forecast is the forecast of the mean demand, and the totals of the period are
    all that is needed: the datamart is summed up once for all requests, and no
    request is spread over its days.
    """
    asked = with_scenarios(models.select(*SEGMENT_KEYS, "mean", "scale", "a", "b"), request_periods(requests))
    found = asked.join(period_totals(dm), [*SEGMENT_KEYS, "period", "start"], "left")
    found = found.withColumn("days", (F.date_diff("end", "start") + 1).cast("long")).withColumn("days_with_data", F.coalesce("with_data", F.lit(0)).cast("long"))
    known_days = F.col("days") - F.col("days_with_data") + F.coalesce("with_demand", F.lit(0))  # a day with data may lack its demand
    new_demand = safe_div(F.coalesce("demand", F.lit(0.0)) * (1 + F.col("demand_pct") / 100.0), known_days)
    found = found.withColumns({"avg_demand": safe_div(F.col("demand"), F.col("with_demand")), "new_demand_mean": new_demand})
    found = found.withColumns(
        {
            "predicted_mean": F.expr("a + b * (new_demand_mean - mean) / scale"),
            "actual_mean": F.when(F.col("days_with_data") == F.col("days"), F.col("requirement")),
        }
    )
    change = F.lit(100.0) * safe_div(F.col("predicted_mean") - F.col("actual_mean"), F.col("actual_mean"))
    return found.select(
        *SEGMENT_KEYS, "request_id", "days", "days_with_data", "avg_demand", "new_demand_mean", "predicted_mean", "actual_mean", change.alias("pct_change")
    )


# ---------------------------------------------------------------- KPI models


def kpi_models(dm: DataFrame) -> DataFrame:
    """Unsegmented fits of service level, queue time and abandon rate on four drivers."""
    rows = M.holdout_split(zero_filled(dm))
    stacked = rows.select(
        "split", *KPI_FEATURES,
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in KPI_TARGETS])).alias("t"),
    ).select("split", *KPI_FEATURES, "t.target", "t.y")
    fitted = fit_with_holdout(stacked, KPI_FEATURES, "y", ["target"])
    terms = [F.lit(" = "), _fmt(F.col("intercept"))]
    for i, f in enumerate(KPI_FEATURES):
        terms += [F.lit(" + "), _fmt(F.col("coef")[i]), F.lit(f"*{f}")]
    return fitted.select(
        "target", "n_train", "n_test", "intercept", "coef", "mae_test", "r2_test",
        F.concat(F.col("target"), *terms).alias("equation"),
    )


# ---------------------------------------------------------------- PCA and staffing model


def pca_rows(dm: DataFrame) -> DataFrame:
    """The feature matrix with each segment's time split."""
    return M.time_split(feature_matrix(dm))


def segment_pca(rows: DataFrame) -> DataFrame:
    return M.fit_pca(rows.where(F.col("split") == "train"), FEATURES)


def pca_projection(rows: DataFrame, pca: DataFrame) -> DataFrame:
    x = F.array(*[F.col(f) for f in FEATURES])
    joined = rows.join(pca.select(*SEGMENT_KEYS, "loadings", "means", "scales"), SEGMENT_KEYS)
    z = M.standardise(x, F.col("means"), F.col("scales"))
    return joined.select(*KEYS, "split", "staffing", M.project(z, F.col("loadings")).alias("scores"))


def staffing_pcr(projection: DataFrame, pca: DataFrame) -> DataFrame:
    """Per segment: staffing regressed on component scores, with train and test fit.

    Scores are padded to the largest k of any segment; padding columns are
    constant zero and get no weight from the minimum-norm solve, so one grouped
    fit covers every k.
    """
    p = max(int(pca.agg(F.max("k")).first()[0] or 0), 1)
    padded = projection.select(
        *SEGMENT_KEYS, "split", "staffing",
        *[F.coalesce(F.get(F.col("scores"), i), F.lit(0.0)).alias(f"s{i}") for i in range(p)],
    )
    names = [f"s{i}" for i in range(p)]
    fit = M.fit_ols(padded.where(F.col("split") == "train"), names, "staffing")
    model = fit.join(pca.select(*SEGMENT_KEYS, "k"), SEGMENT_KEYS).withColumn(
        "coef", F.slice(F.col("coef"), 1, F.col("k"))
    )
    scored = projection.join(model.select(*SEGMENT_KEYS, "intercept", "coef"), SEGMENT_KEYS).select(
        *SEGMENT_KEYS, "split", F.col("staffing").alias("y"),
        (F.col("intercept") + M.array_dot(F.col("coef"), F.slice(F.col("scores"), 1, F.size("coef")))).alias("y_hat"),
    )
    metrics = M.evaluate(scored, [*SEGMENT_KEYS, "split"])
    wide = metrics.groupBy(*SEGMENT_KEYS).agg(
        *[
            F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{m}_{s}")
            for s in ("train", "test")
            for m in ("n", "r2", "mse")
        ]
    )
    return model.join(wide, SEGMENT_KEYS, "left").select(
        *SEGMENT_KEYS,
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "k", "intercept", "coef", "r2_train", "r2_test", "mse_train", "mse_test",
    )


def week_windows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Feature rows inside each shock request's seven-day window (date equi-join)."""
    days = requests.select(
        "request_id", "feature", "pct", F.explode(F.sequence("start_date", F.date_add("start_date", 6))).alias("date")
    )
    return rows.join(days, "date")


def week_profile_wide(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Window means of the 36 features and staffing per segment and request."""
    inside = week_windows(rows, requests)
    return inside.groupBy(*SEGMENT_KEYS, "request_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.first("feature").alias("feature"),
        F.first("pct").alias("pct"),
        *[F.avg(f).alias(f) for f in [*FEATURES, "staffing"]],
    )


def week_profile(rows: DataFrame, requests: DataFrame) -> DataFrame:
    wide = week_profile_wide(rows, requests)
    names = [*FEATURES, "staffing"]
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n))]).alias("feature", "value")
    return wide.select(*SEGMENT_KEYS, "request_id", "days", stacked).select(
        *SEGMENT_KEYS, "request_id", "feature", "days", "value"
    )


def feature_position(name: Column) -> Column:
    """0-based position of a display feature name in model order; NULL if unknown."""
    names = F.array(*[F.lit(n) for n in DISPLAY_NAMES])
    pos = F.array_position(names, name)
    return F.when(pos > 0, pos - 1)


def feature_shock(rows: DataFrame, pca: DataFrame, pcr: DataFrame, requests: DataFrame) -> DataFrame:
    """Predicted staffing when one feature of the week's profile is scaled."""
    wide = week_profile_wide(rows, requests).withColumn("j", feature_position(F.col("feature"))).where(
        F.col("j").isNotNull()
    )
    factor = 1 + F.col("pct") / 100.0
    x = F.transform(F.array(*[F.col(f) for f in FEATURES]), lambda v, i: F.when(i == F.col("j"), v * factor).otherwise(v))
    models = pca.select(*SEGMENT_KEYS, "loadings", "means", "scales").join(
        pcr.select(*SEGMENT_KEYS, "intercept", "coef"), SEGMENT_KEYS
    )
    joined = wide.join(models, SEGMENT_KEYS)
    scores = M.project(M.standardise(x, F.col("means"), F.col("scales")), F.col("loadings"))
    pred = F.col("intercept") + M.array_dot(F.col("coef"), scores)
    return joined.select(
        *SEGMENT_KEYS, "request_id", pred.alias("predicted_staffing"), F.col("staffing").alias("actual_staffing")
    ).withColumn("change", F.col("predicted_staffing") - F.col("actual_staffing"))


def adjusted_loadings(pca: DataFrame, requests: DataFrame) -> DataFrame:
    """Loadings with the shocked feature's entry of every component scaled."""
    reqs = requests.select("request_id", "pct", feature_position(F.col("feature")).alias("j")).where(
        F.col("j").isNotNull()
    )
    grid = with_scenarios(pca.select(*SEGMENT_KEYS, "loadings"), reqs)
    factor = 1 + F.col("pct") / 100.0
    scaled = F.transform(
        F.col("loadings"),
        lambda comp: F.transform(comp, lambda v, i: F.when(i == F.col("j"), v * factor).otherwise(v)),
    )
    return grid.select(*SEGMENT_KEYS, "request_id", scaled.alias("loadings"))
