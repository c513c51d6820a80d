"""Per-segment model fitting as aggregations.

Instead of fitting one model per segment in a loop, every fit reads the training
rows once. Each task reduces its rows of a segment to their number, means and
centred co-moments ``sum((x_i - m_i)(x_j - m_j))``, and such summaries merge
exactly, whatever the means of their parts. So a segment of any size is fitted
without gathering its rows: only one small matrix per task and segment is
shuffled, and the merged one is solved where it arrives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffcast.operators.windows import SEGMENT_KEYS

TEST_SHARE = 0.2
SPLIT_SEED = 42
TRAIN_SHARE = 0.7
# Eigenvalue of the correlation matrix, relative to the largest, below which a
# direction counts as collinear.
RANK_TOLERANCE = 1e-10
# Spread of a feature, relative to the widest one, below which it counts as constant.
CONSTANT_TOLERANCE = 1e-13


# ---------------------------------------------------------------- splits


def holdout_split(df: DataFrame, keys: list[str] | None = None, test_share: float = TEST_SHARE,
                  seed: int = SPLIT_SEED) -> DataFrame:
    """Mark ``ceil(test_share * n)`` rows of each segment as ``test``, the rest ``train``.

    Rows are ranked by a seeded hash of the segment and date, so the choice is
    the same on every run and independent of partitioning and input order.
    """
    keys = keys or SEGMENT_KEYS
    rank_key = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("date"))
    w = Window.partitionBy(*keys).orderBy(rank_key, F.col("date"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    n_test = F.ceil(n * F.lit(test_share))
    return df.withColumn("split", F.when(F.row_number().over(w) <= n_test, F.lit("test")).otherwise(F.lit("train")))


def time_split(df: DataFrame, keys: list[str] | None = None, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Train on dates up to the one at 0-based position ``floor(train_share * n)``."""
    keys = keys or SEGMENT_KEYS
    seg = Window.partitionBy(*keys)
    pos = F.row_number().over(seg.orderBy("date")) - 1
    staged = df.withColumn("_pos", pos).withColumn("_n", F.count(F.lit(1)).over(seg))
    cut_pos = F.floor(F.col("_n").cast("double") * F.lit(train_share))
    cut = F.max(F.when(F.col("_pos") == cut_pos, F.col("date"))).over(seg)
    return (
        staged.withColumn("_cut", cut)
        .withColumn("split", F.when(F.col("date") <= F.col("_cut"), F.lit("train")).otherwise(F.lit("test")))
        .drop("_pos", "_n", "_cut")
    )


# ---------------------------------------------------------------- scaling


def fit_scaler(train: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per segment and feature: non-NULL count, mean and population deviation (1 if 0)."""
    keys = keys if keys is not None else SEGMENT_KEYS
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"n__{f}"), F.avg(f).alias(f"mean__{f}"), F.stddev_pop(f).alias(f"sd__{f}")]
    wide = train.groupBy(*keys).agg(*aggs)
    stacked = F.stack(
        F.lit(len(features)),
        *[x for f in features for x in (F.lit(f), F.col(f"n__{f}"), F.col(f"mean__{f}"), F.col(f"sd__{f}"))],
    ).alias("feature", "n", "mean", "sd")
    scale = F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd"))
    return wide.select(*keys, stacked).select(*keys, "feature", "n", "mean", scale.alias("scale"))


# ---------------------------------------------------------------- least squares


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Moments:
    """Number, means and centred co-moments of some rows; two of them add up to those of all their rows."""

    __slots__ = ("n", "mean", "products")

    def __init__(self, n: float, mean: np.ndarray, products: np.ndarray):
        self.n, self.mean, self.products = n, mean, products

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        # Relative to the first row, a constant column has exactly no spread.
        mean = x[0] + (x - x[0]).mean(axis=0)
        centred = x - mean
        return cls(len(x), mean, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.mean - self.mean
        products = self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, self.mean + apart * (other.n / n), products)


#: Segments whose summaries a task holds at once before it passes them on.
HELD_SEGMENTS = 2000


def _summaries(keys: list[str], columns: list[str]):
    """Each task's rows as one summary per segment."""

    def rows(held: dict[tuple, Moments]) -> pd.DataFrame:
        found = [(*key, m.n, m.mean, m.products.ravel()) for key, m in held.items()]
        return pd.DataFrame(found, columns=[*keys, "n", "mean", "products"])

    def summarise(batches):
        held: dict[tuple, Moments] = {}
        for pdf in batches:
            values = pdf[columns].to_numpy(dtype=float)
            for key, at in pdf.groupby(keys, sort=False, dropna=False).indices.items():
                key, own = key if isinstance(key, tuple) else (key,), Moments.of(values[at])
                held[key] = held[key] + own if key in held else own
            if len(held) > HELD_SEGMENTS:
                yield rows(held)
                held = {}
        yield rows(held)

    return summarise


def comoments(train: DataFrame, features: list[str], target: str | None, keys: list[str]) -> DataFrame:
    """Centred co-moments per group: ``n``, ``x_mean``, upper-triangle ``sxx``, and with a target ``y_mean``, ``sxy`` and ``syy``.

    One pass over the rows. A column with a missing value makes its moments NaN.
    """
    if not keys:
        raise ValueError("comoments needs at least one grouping key")
    columns, p = [*features, *([target] if target else [])], len(features)
    group = [train.schema[k] for k in keys]
    numbers = T.ArrayType(T.DoubleType())
    summary = T.StructType([*group, T.StructField("n", T.LongType()), T.StructField("mean", numbers), T.StructField("products", numbers)])
    fields = {"x_mean": numbers, "sxx": numbers} | ({"y_mean": T.DoubleType(), "sxy": numbers, "syy": T.DoubleType()} if target else {})
    upper = np.triu_indices(p)

    def row(key: tuple, total: Moments) -> list:
        found = [*key, total.n, total.mean[:p], total.products[:p, :p][upper]]
        return found + ([total.mean[p], total.products[:p, p], total.products[p, p]] if target else [])

    def merge(batches):
        """Add up summaries that come in the order of their keys."""
        last = total = None
        for pdf in batches:
            done = []
            for *key, n, mean, products in pdf.itertuples(index=False, name=None):
                key = tuple(None if pd.isna(k) else k for k in key)
                part = Moments(n, np.asarray(mean), np.reshape(products, (len(columns), len(columns))))
                if total is not None and key == last:
                    total = total + part
                    continue
                if total is not None:
                    done.append(row(last, total))
                last, total = key, part
            yield pd.DataFrame(done, columns=[*keys, "n", *fields])
        if total is not None:
            yield pd.DataFrame([row(last, total)], columns=[*keys, "n", *fields])

    parts = train.select(*keys, *(F.col(_q(c)).cast("double").alias(c) for c in columns)).mapInPandas(_summaries(keys, columns), summary)
    merged = T.StructType([*group, T.StructField("n", T.LongType()), *(T.StructField(name, kind) for name, kind in fields.items())])
    # The summaries are few bytes but much work, so they go to all cores, and many segments share a call.
    cores = train.sparkSession.sparkContext.defaultParallelism
    return parts.repartition(cores, *keys).sortWithinPartitions(*keys).mapInPandas(merge, merged)


def _unpack(upper: list[float], p: int) -> np.ndarray:
    m = np.zeros((p, p))
    for (i, j), v in zip(_pairs(p), upper):
        m[i, j] = m[j, i] = v
    return m


def min_norm_solve(sxx: np.ndarray, sxy: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the normal equations ``sxx b = sxy``.

    Rank is judged on the correlation-scaled matrix, so features measured on
    very different scales (demand in the tens of thousands, shares below one)
    are not mistaken for collinear. Constant features get coefficient 0. When
    features are truly collinear, the solution is projected off the null space
    in original units, which makes it the minimum-norm least-squares solution.
    """
    p = sxx.shape[0]
    beta = np.zeros(p)
    if p == 0:
        return beta
    d = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    if d.max() <= 0:
        return beta
    live = d > CONSTANT_TOLERANCE * d.max()
    dl = d[live]
    corr = sxx[np.ix_(live, live)] / np.outer(dl, dl)
    vals, vecs = np.linalg.eigh(corr)
    keep = vals > RANK_TOLERANCE * vals.max()
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    b = (vecs @ (inv * (vecs.T @ (sxy[live] / dl)))) / dl
    if not keep.all():
        null = vecs[:, ~keep] / dl[:, None]
        q, _ = np.linalg.qr(null)
        b = b - q @ (q.T @ b)
    beta[live] = b
    return beta


def _solver(keys: list[str], p: int):
    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                rec = row._asdict()
                sxx = _unpack(list(rec["sxx"]), p)
                coef = min_norm_solve(sxx, np.asarray(rec["sxy"], dtype=float))
                intercept = float(rec["y_mean"] - np.dot(coef, np.asarray(rec["x_mean"], dtype=float)))
                out.append({**{k: rec[k] for k in keys}, "n": int(rec["n"]), "intercept": intercept,
                            "coef": [float(c) for c in coef]})
            yield pd.DataFrame(out, columns=[*keys, "n", "intercept", "coef"])

    return solve


def fit_ols(train: DataFrame, features: list[str], target: str, keys: list[str] | None = None) -> DataFrame:
    """Least squares with intercept per group; minimum-norm when features are collinear.

    Returns ``keys, n, intercept, coef array<double>`` with ``coef`` in feature order.
    """
    keys = keys if keys is not None else SEGMENT_KEYS
    moments = comoments(train, features, target, keys)
    schema = T.StructType(
        [train.schema[k] for k in keys]
        + [
            T.StructField("n", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
        ]
    )
    return moments.mapInPandas(_solver(keys, len(features)), schema)


def linear_prediction(intercept: Column, coef: Column, features: list[str]) -> Column:
    """``intercept + coef . x`` with ``x`` the named columns."""
    total = intercept
    for i, f in enumerate(features):
        total = total + coef[i] * F.col(f)
    return total


def array_dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays, JVM-side."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


# ---------------------------------------------------------------- evaluation


def r_squared(sse: Column, sst: Column, n: Column) -> Column:
    """``1 - SSE/SST``; 1 or 0 for a constant target; NULL under two rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def evaluate(scored: DataFrame, keys: list[str], actual: str = "y", predicted: str = "y_hat") -> DataFrame:
    """MAE, MSE and R^2 of ``predicted`` against ``actual`` per group."""
    err = F.col(actual) - F.col(predicted)
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(*keys, "n", "mae", "mse", r_squared(F.col("sse"), F.col("sst"), F.col("n")).alias("r2"))


# ---------------------------------------------------------------- PCA


def _pca_solver(keys: list[str], p: int, variance: float):
    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                rec = row._asdict()
                products = _unpack(list(rec["sxx"]), p)
                if not np.isfinite(products).all():
                    continue
                scales = np.sqrt(np.diag(products) / rec["n"])
                scales[scales == 0] = 1.0
                cov = products / np.outer(scales, scales)
                vals, vecs = np.linalg.eigh(cov)
                order = np.argsort(vals)[::-1]
                vals = np.clip(vals[order], 0.0, None)
                vecs = vecs[:, order]
                total = vals.sum()
                if total <= 0:
                    continue
                share = vals / total
                k = int(np.searchsorted(np.cumsum(share) > variance, True) + 1)
                k = min(k, p)
                loadings = []
                for c in range(k):
                    v = vecs[:, c]
                    if v[np.argmax(np.abs(v))] < 0:
                        v = -v
                    loadings.append([float(x) for x in v])
                out.append({
                    **{key: rec[key] for key in keys},
                    "n_train": int(rec["n"]),
                    "k": k,
                    "explained": [float(x) for x in share[:k]],
                    "loadings": loadings,
                    "means": [float(x) for x in rec["x_mean"]],
                    "scales": [float(x) for x in scales],
                })
            yield pd.DataFrame(out, columns=[*keys, "n_train", "k", "explained", "loadings", "means", "scales"])

    return solve


def fit_pca(train: DataFrame, features: list[str], keys: list[str] | None = None,
            variance: float = 0.95) -> DataFrame:
    """Principal components of the standardised features per segment.

    Standardisation uses the training mean and population deviation (1 when 0).
    Components come from the covariance of the standardised training rows; the
    fewest leading ones explaining more than ``variance`` are kept, each signed
    so that its largest-magnitude loading is positive.
    """
    keys = keys if keys is not None else SEGMENT_KEYS
    moments = comoments(train, features, None, keys)
    schema = T.StructType(
        [train.schema[k] for k in keys]
        + [
            T.StructField("n_train", T.LongType()),
            T.StructField("k", T.IntegerType()),
            T.StructField("explained", T.ArrayType(T.DoubleType())),
            T.StructField("loadings", T.ArrayType(T.ArrayType(T.DoubleType()))),
            T.StructField("means", T.ArrayType(T.DoubleType())),
            T.StructField("scales", T.ArrayType(T.DoubleType())),
        ]
    )
    return moments.mapInPandas(_pca_solver(keys, len(features), variance), schema)


def standardise(x: Column, means: Column, scales: Column) -> Column:
    return F.zip_with(F.zip_with(x, means, lambda a, m: a - m), scales, lambda d, s: d / s)


def project(z: Column, loadings: Column) -> Column:
    """Component scores: the dot product of ``z`` with each loading vector."""
    return F.transform(loadings, lambda comp: array_dot(comp, z))


def reconstruct(scores: Column, loadings: Column, means: Column, scales: Column) -> Column:
    """Map component scores back to feature units: ``scores . loadings * scales + means``."""
    n = F.size(means)
    z = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda j: F.aggregate(
            F.zip_with(scores, loadings, lambda s, comp: s * F.get(comp, j)), F.lit(0.0), lambda acc, v: acc + v
        ),
    )
    return F.zip_with(F.zip_with(z, scales, lambda a, s: a * s), means, lambda a, m: a + m)
