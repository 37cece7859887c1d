"""Churn classifiers over one shared design matrix.

The preprocessing state (medians, centres, scales, modes and training levels) is
fitted with the distributed aggregations of ``attrition.operators.features`` and
is small by construction: one number per numeric feature and one entry per level
of a categorical feature whose levels the cleaning step has already restricted
to a fixed domain. ``MAX_LEVELS`` guards that bound before the state is brought
to the driver. The design matrix is then a single projection (impute, scale,
indicate) that stays inside whole-stage codegen.

Estimators:

* baseline: the training churn rate as every score, the majority class as the
  prediction;
* logistic: balanced class weights and an unpenalised intercept, minimising
  ``sum w * log-loss + 0.5 * |b|^2``. Newton steps reach the optimum in under ten
  passes over the rows, where a gradient method needs hundreds;
* forest: balanced random forest;
* booster: gradient-boosted trees with the positive class up-weighted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.ordered import value_bucket
from attrition.operators import features as FE
from attrition.operators.calibration import platt_by_fold
from attrition.session import cut_lineage

MAX_LEVELS = 1000
#: Rows that give a logistic fit on a large table its starting point.
START_ROWS = 50_000
#: Rows in each part of a large table that trees are trained on.
PART_ROWS = 100_000
FEATURES, LABEL, WEIGHT, SCORE = "features", "label", "weight", "score"

# Booster settings by preset name: rounds, depth, learning rate, rows per leaf, row and
# feature sampling. "default" and "deeper" are plain; "tuned" is the rounded result of a
# search with ``training.tune_booster``.
BOOSTER_PRESETS = {
    "default": {"rounds": 150, "depth": 4, "rate": 0.05, "min_rows": 1, "subsample": 1.0, "colsample": 1.0},
    "deeper": {"rounds": 150, "depth": 5, "rate": 0.05, "min_rows": 1, "subsample": 1.0, "colsample": 1.0},
    "tuned": {"rounds": 250, "depth": 5, "rate": 0.018, "min_rows": 72, "subsample": 0.62, "colsample": 0.75, "positive_weight": 1.97},
}
FOREST = {"trees": 200, "depth": 8, "min_rows": 10}


class ModelError(ValueError):
    """A model cannot be fitted from the given rows."""


@dataclass
class Preprocess:
    """Fitted imputation, scaling and level state, in design-column order."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    scale: bool = True

    def terms(self) -> list[tuple[str, str, str | None]]:
        """(term, feature, level) of every design column."""
        out = [(f, f, None) for f in self.numeric]
        for f in self.categorical:
            out += [(f"{f}_{lv}", f, lv) for lv in self.levels.get(f, [])]
        return out

    def _numbers(self) -> list[Column]:
        cols = []
        for f in self.numeric:
            x = F.coalesce(F.col(f).cast("double"), F.lit(self.medians.get(f)).cast("double"))
            if self.scale:
                x = (x - F.lit(self.means[f])) / F.lit(self.stds[f])
            cols.append(F.coalesce(x, F.lit(0.0)))
        return cols

    def columns(self) -> list[Column]:
        cols = self._numbers()
        for f in self.categorical:
            v = F.coalesce(FE.categorical_text(f), F.lit(self.modes.get(f)))
            cols += [F.coalesce((v == F.lit(lv)).cast("double"), F.lit(0.0)) for lv in self.levels.get(f, [])]
        return cols

    def packed(self) -> Column:
        """The design columns in short: numbers, and each level's place in its list (from 1; 0: unknown)."""
        places = []
        for f in self.categorical:
            known = F.array(*[F.lit(lv) for lv in self.levels.get(f, [])]).cast("array<string>")
            places.append(F.coalesce(F.array_position(known, F.coalesce(FE.categorical_text(f), F.lit(self.modes.get(f)))), F.lit(0)))
        return F.struct(F.array(*self._numbers()).cast("array<double>").alias("numbers"), F.array(*places).cast("array<smallint>").alias("places"))

    def unpacked(self, packed: Column) -> Column:
        """All design columns of a :meth:`packed` row, as an array."""
        levels = [
            (packed["places"][k] == F.lit(i + 1)).cast("double") for k, f in enumerate(self.categorical) for i in range(len(self.levels.get(f, [])))
        ]
        return F.concat(packed["numbers"], F.array(*levels).cast("array<double>"))

    def design(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus the dense ``features`` vector."""
        return df.select(*keep, array_to_vector(F.array(*self.columns())).alias(FEATURES))


def fit_preprocess(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], scale: bool = True) -> Preprocess:
    """Fit imputation, scaling and levels on ``train`` (engineered features present)."""
    numeric, categorical = list(numeric), list(categorical)
    imputer = FE.fit_imputer(train, numeric, categorical).collect()
    pp = Preprocess(numeric, categorical, scale=scale)
    pp.medians = {r["feature"]: r["value"] for r in imputer if r["kind"] == "numeric"}
    pp.modes = {r["feature"]: r["level"] for r in imputer if r["kind"] == "categorical"}
    if numeric and scale:
        med = train.sparkSession.createDataFrame(
            [(f, "numeric", pp.medians.get(f)) for f in numeric], "feature string, kind string, value double"
        )
        for r in FE.fit_scaler(train, med, numeric).collect():
            pp.means[r["feature"]] = r["mean"] if r["mean"] is not None else 0.0
            pp.stds[r["feature"]] = r["std"] if r["std"] is not None else 1.0
        for f in numeric:
            pp.means.setdefault(f, 0.0)
            pp.stds.setdefault(f, 1.0)
    if categorical:
        level_rows = FE.fit_levels(train, categorical).select(
            "feature", F.slice("levels", 1, MAX_LEVELS + 1).alias("levels")
        ).collect()
        for r in level_rows:
            if len(r["levels"]) > MAX_LEVELS:
                raise ModelError(f"{r['feature']} has more than {MAX_LEVELS} training levels")
            pp.levels[r["feature"]] = list(r["levels"])
    return pp


def fit_preprocess_by_fold(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], folds: Sequence[int]) -> list[Preprocess]:
    """:func:`fit_preprocess` of the rows outside each of ``folds``, from counts that are taken once per fold."""
    numeric, categorical = list(numeric), list(categorical)
    rows = rows.where(F.col("fold").isNotNull())
    out = {f: Preprocess(numeric, categorical) for f in folds}
    left_out = F.broadcast(rows.sparkSession.createDataFrame([(int(f),) for f in folds], "held_out int"))

    def counts(features: list[str], value: Callable[[str], Column]) -> DataFrame:
        """Rows per held-out fold, feature and value; missing values are left out."""
        long = rows.select("fold", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), value(f).alias("score")) for f in features])))
        own = long.where(F.col("score").isNotNull()).groupBy("fold", "feature", "score").agg(F.count("*").alias("rows"))
        return own.join(left_out, F.col("fold") != F.col("held_out")).groupBy("held_out", "feature", "score").agg(F.sum("rows").alias("rows"))

    if numeric:
        # Coarse buckets first, so that only values close to a median are counted one by one.
        by = Window.partitionBy("held_out", "feature")
        number, middle = lambda f: F.col(f).cast("double"), (F.col("total") - 1) / 2
        coarse = counts(numeric, lambda f: value_bucket(f)).select(
            "held_out", "feature", F.col("score").alias("bucket"), "rows", F.sum("rows").over(by).alias("total"),
            F.sum("rows").over(by.orderBy("score")).alias("upto"),
        ).select("*", (F.col("upto") - F.col("rows")).alias("before"))
        near = coarse.where((F.col("upto") > F.floor(middle)) & (F.col("before") <= F.ceil(middle))).drop("rows", "upto").collect()
        wanted = {f: sorted({r["bucket"] for r in near if r["feature"] == f}) for f in numeric}
        close = counts(numeric, lambda f: F.when(value_bucket(f).isin(wanted[f]), number(f))).withColumn("bucket", value_bucket("score"))
        buckets = rows.sparkSession.createDataFrame(near, coarse.drop("rows", "upto").schema) if near else coarse.drop("rows", "upto")
        upto = F.col("before") + F.sum("rows").over(Window.partitionBy("held_out", "feature", "bucket").orderBy("score"))
        medians = close.join(F.broadcast(buckets), ["held_out", "feature", "bucket"]).withColumn("upto", upto).groupBy("held_out", "feature").agg(
            F.min(F.when(F.col("upto") > F.floor(middle), F.col("score"))).alias("low"),
            F.min(F.when(F.col("upto") > F.ceil(middle), F.col("score"))).alias("high"), F.first(middle - F.floor(middle)).alias("part"),
        )
        for r in medians.collect():
            out[r["held_out"]].medians[r["feature"]] = r["low"] + r["part"] * (r["high"] - r["low"])
        stats = [f(F.col(c).cast("double")).alias(f"{name}{k}") for k, c in enumerate(numeric)
                 for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop), ("low", F.min), ("high", F.max))]
        per_fold = rows.groupBy("fold").agg(F.count("*").alias("rows"), *stats).collect()
        for f, pp in out.items():
            used = [r for r in per_fold if r["fold"] != f]
            for k, c in enumerate(numeric):
                parts = [(r[f"n{k}"], r[f"mean{k}"], r[f"var{k}"], r[f"low{k}"], r[f"high{k}"]) for r in used if r[f"n{k}"]]
                median, missing = pp.medians.get(c), sum(r["rows"] - r[f"n{k}"] for r in used)
                if median is not None and missing:
                    parts.append((missing, median, 0.0, median, median))
                pp.means[c], pp.stds[c] = _merged(parts)
    if categorical:
        levels = counts(categorical, FE.categorical_text).groupBy("held_out", "feature").agg(
            F.min_by("score", F.struct(-F.col("rows"), F.col("score"))).alias("mode"),
            F.slice(F.array_sort(F.collect_set("score")), 1, MAX_LEVELS + 1).alias("levels"),
        )
        for r in levels.collect():
            if len(r["levels"]) > MAX_LEVELS:
                raise ModelError(f"{r['feature']} has more than {MAX_LEVELS} training levels")
            out[r["held_out"]].modes[r["feature"]], out[r["held_out"]].levels[r["feature"]] = r["mode"], list(r["levels"])
    return [out[f] for f in folds]


def _merged(parts: list[tuple]) -> tuple[float, float]:
    """Mean and population scale (1 when constant) of groups given by their rows, mean, variance, minimum and maximum."""
    if not parts:
        return 0.0, 1.0
    n, mean, variance, low, high = np.array(parts, dtype=float).T
    centre = float((n * mean).sum() / n.sum())
    if low.min() == high.max():
        return centre, 1.0
    return centre, float(np.sqrt((n * (variance + (mean - centre) ** 2)).sum() / n.sum())) or 1.0


def label_counts(train: DataFrame, label: str = preset.LABEL) -> tuple[int, int]:
    """(negatives, positives) of the training labels."""
    r = train.agg(
        F.sum((F.col(label) == 0).cast("long")).alias("neg"),
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
    ).first()
    neg, pos = int(r["neg"] or 0), int(r["pos"] or 0)
    if neg == 0 or pos == 0:
        raise ModelError(f"training rows need both classes (negatives={neg}, positives={pos})")
    return neg, pos


def balanced_weight(label: Column, neg: int, pos: int) -> Column:
    """n / (2 * rows of the class), the balanced class weight."""
    n = neg + pos
    return F.when(label == 1, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * neg)))


def training_frame(train: DataFrame, pp: Preprocess, weight: Column, label: str = preset.LABEL) -> DataFrame:
    rows = train.filter(F.col(label).isNotNull())
    return pp.design(rows.withColumn(WEIGHT, weight).withColumn(LABEL, F.col(label).cast("double")), [LABEL, WEIGHT])


def spread(frame: DataFrame, count: int) -> DataFrame:
    """Large training tables in even parts of about ``PART_ROWS`` of their ``count`` rows.

    Tree trainers keep each part in memory and read it once for every level of trees.
    """
    return frame.repartition(-(-count // PART_ROWS)) if count > PART_ROWS * 8 else frame


def probability(model, design: DataFrame) -> DataFrame:
    """``design`` with ``score`` = the model's churn probability (column 1)."""
    out = model.transform(design)
    return out.withColumn(SCORE, vector_to_array(F.col("probability")).getItem(1))


@dataclass
class Linear:
    """A logistic model: the intercept and a coefficient for every design column."""

    intercept: float
    coefficients: DenseVector

    def margin(self, columns: Sequence[Column]) -> Column:
        """The log odds of a row with these design ``columns``.

        A sum over arrays: Catalyst takes very long to compare nested additions of many terms.
        """
        weights = F.array(*[F.lit(float(b)) for b in self.coefficients])
        parts = F.zip_with(F.array(*columns), weights, lambda x, b: x * b)
        return F.aggregate(parts, F.lit(self.intercept), lambda total, part: total + part)


@dataclass
class Fitted:
    """A fitted preprocessing state with its model (or the baseline rate)."""

    kind: str
    pp: Preprocess
    model: object = None
    rate: float | None = None
    majority: int | None = None

    def score(self, df: DataFrame, keep: Sequence[str] = (preset.ID,)) -> DataFrame:
        if self.kind == "baseline":
            return df.select(*keep, F.lit(self.rate).alias(SCORE), F.lit(self.majority).alias("predicted"))
        if self.kind == "logistic":
            return df.select(*keep, (1 / (1 + F.exp(-self.model.margin(self.pp.columns())))).alias(SCORE))
        design = self.pp.design(df, keep)
        return probability(self.model, design).select(*keep, SCORE)

    def calibration_input(self, df: DataFrame, keep: Sequence[str] = (preset.ID,)) -> DataFrame:
        """What a calibrator sees as ``score``: the logistic margin, or the
        probability for models without one (trees, baseline)."""
        if self.kind != "logistic":
            return self.score(df, keep)
        return df.select(*keep, self.model.margin(self.pp.columns()).alias(SCORE))


def fit_baseline(train: DataFrame, label: str = preset.LABEL) -> Fitted:
    """The training churn rate and the majority class (0 on a tie)."""
    neg, pos = label_counts(train, label)
    return Fitted("baseline", Preprocess([], []), rate=pos / (neg + pos), majority=1 if pos > neg else 0)


@dataclass
class Member:
    """A logistic fit in progress: the rows outside ``fold``, its class weights and its coefficients (intercept first)."""

    fold: int
    pp: Preprocess
    known: dict[str, list[str]]
    weights: tuple[float, float]
    b: np.ndarray

    def design(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A leading 1 and the design columns; missing numbers are NaN, and levels are places in ``known`` (missing: -1)."""
        x = np.ones((len(numbers), len(self.b)))
        for k, f in enumerate(self.pp.numeric):
            median = self.pp.medians.get(f)
            filled = np.where(np.isnan(numbers[:, k]), np.nan if median is None else median, numbers[:, k])
            x[:, 1 + k] = np.nan_to_num((filled - self.pp.means[f]) / self.pp.stds[f])
        column = 1 + len(self.pp.numeric)
        for k, f in enumerate(self.pp.categorical):
            own = self.pp.levels.get(f, [])
            place = np.where(places[:, k] < 0, self.known[f].index(self.pp.modes[f]) if own else 0, places[:, k])
            for level in own:
                x[:, column] = place == self.known[f].index(level)
                column += 1
        return x


def _loss_and_slopes(rows: DataFrame, b: Sequence[Member]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For each member, the weighted log loss of its ``rows`` (fold, label, numbers, places), its gradient and curvature.

    Every task adds up its own rows for all members; Spark adds up the tasks, entry by entry.
    """
    widths = [len(m.b) for m in b]

    def part(batches):
        totals = [np.zeros(1 + width + width * width) for width in widths]
        for batch in batches:
            fold, y = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            numbers, places = (np.asarray(pc.list_flatten(batch.column(k))).reshape(len(y), -1) if len(y) else None for k in (2, 3))
            for m, total in zip(b, totals):
                used = fold != m.fold
                if not used.any():
                    continue
                label, x = y[used], m.design(numbers[used], places[used])
                w, margin = np.where(label == 1, m.weights[1], m.weights[0]), x @ m.b
                p = 1 / (1 + np.exp(-margin))
                loss = (w * (np.logaddexp(0, margin) - label * margin)).sum()
                total += np.concatenate([[loss], x.T @ (w * (p - label)), (x.T @ (x * (w * p * (1 - p))[:, None])).ravel()])
        total = np.concatenate(totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])

    sums = rows.mapInArrow(part, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    found = np.zeros(sum(1 + width + width * width for width in widths))
    found[sums["place"].to_numpy()] = sums["total"].to_numpy()
    out = []
    for width in widths:
        own, found = found[: 1 + width + width * width], found[1 + width + width * width :]
        out.append((own[0], own[1 : 1 + width], own[1 + width :].reshape(width, width)))
    return out


def fit_logistic(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str = preset.LABEL,
    max_iter: int = 50, tol: float = 1e-12,
) -> Fitted:
    """The optimum over all labelled rows, by Newton's method."""
    return fit_logistic_by_fold(train.withColumn("fold", F.lit(0)), numeric, categorical, [-1], label, max_iter, tol)[0]


def fit_logistic_by_fold(
    rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], folds: Sequence[int], label: str = preset.LABEL,
    max_iter: int = 50, tol: float = 1e-12,
) -> list[Fitted]:
    """For each of ``folds``, the optimum over the labelled rows outside it; every pass serves all fits.

    Large tables start from the optimum of about ``START_ROWS`` drawn rows, which saves most
    of the passes over the whole table and leaves the optimum as it is.
    """
    states = fit_preprocess_by_fold(rows, numeric, categorical, folds)
    counted = rows.groupBy("fold").agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).collect()
    known = {f: sorted({lv for pp in states for lv in pp.levels.get(f, [])}) for f in categorical}
    members, counts = [], []
    for f, pp in zip(folds, states):
        neg, pos = (sum(r[side] for r in counted if r["fold"] is not None and r["fold"] != f) for side in ("neg", "pos"))
        if neg == 0 or pos == 0:
            raise ModelError(f"training rows need both classes (negatives={neg}, positives={pos})")
        counts.append(neg + pos)
        members.append(Member(f, pp, known, ((neg + pos) / (2.0 * neg), (neg + pos) / (2.0 * pos)), np.zeros(1 + len(pp.terms()))))
    places = []
    for f in categorical:
        text = FE.categorical_text(f)
        places.append(F.when(text.isNull(), -1).otherwise(F.array_position(F.array(*[F.lit(lv) for lv in known[f]]).cast("array<string>"), text) - 1))
    packed = cut_lineage(rows.where(F.col(label).isNotNull() & F.col("fold").isNotNull()).select(
        "fold", F.col(label).cast("double").alias(LABEL),
        F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in numeric]).cast("array<double>").alias("numbers"),
        F.array(*places).cast("array<int>").alias("places"),
    ))
    total = sum(r["neg"] + r["pos"] for r in counted if r["fold"] is not None)
    if total > 2 * START_ROWS:
        drawn = cut_lineage(packed.sample(START_ROWS / total, seed=preset.SEED))
        members = _optima(drawn, members, [START_ROWS] * len(members), max_iter, 1e-6)
    members = _optima(packed, members, counts, max_iter, tol)
    return [Fitted("logistic", m.pp, Linear(float(m.b[0]), DenseVector(m.b[1:]))) for m in members]


def _optima(rows: DataFrame, members: list[Member], counts: Sequence[int], max_iter: int, tol: float) -> list[Member]:
    """Newton steps from each member's coefficients; one that raises the loss is halved. They
    end when another would lower the loss by less than ``tol`` times the member's rows."""
    members, steps, least = list(members), [np.zeros(len(m.b)) for m in members], [np.inf] * len(members)
    open_fits = list(range(len(members)))
    for _ in range(max_iter):
        found = _loss_and_slopes(rows, [replace(members[i], b=members[i].b + steps[i]) for i in open_fits])
        for i, (loss, slope, curve) in zip(list(open_fits), found):
            b = members[i].b + steps[i]
            penalty = np.append(0.0, np.ones(len(b) - 1))
            loss += 0.5 * (penalty * b**2).sum()
            if loss > least[i] + tol * counts[i]:
                steps[i] = steps[i] / 2
                continue
            members[i], least[i] = replace(members[i], b=b), loss
            slope = slope + penalty * b
            steps[i] = -np.linalg.solve(curve + np.diag(penalty), slope)
            if -slope @ steps[i] < tol * counts[i]:
                open_fits.remove(i)
        if not open_fits:
            return members
    raise ModelError(f"no optimum after {max_iter} passes")


def fit_forest(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str = preset.LABEL,
    seed: int = preset.SEED, trees: int = FOREST["trees"], depth: int = FOREST["depth"], min_rows: int = FOREST["min_rows"],
) -> Fitted:
    pp = fit_preprocess(train, numeric, categorical, scale=False)
    neg, pos = label_counts(train, label)
    frame = training_frame(train, pp, balanced_weight(F.col(label), neg, pos), label)
    frame = spread(frame, neg + pos)
    rf = RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, numTrees=trees, maxDepth=depth,
        minInstancesPerNode=min_rows, featureSubsetStrategy="sqrt", seed=seed,
    )
    return Fitted("forest", pp, rf.fit(frame))


def fit_booster(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str = preset.LABEL,
    settings: dict | str = "default", seed: int = preset.SEED,
    more_rows: Callable[[Preprocess], DataFrame] | None = None,
) -> Fitted:
    """Boosted trees; the positive class carries ``positive_weight`` (default: negatives/positives).

    ``more_rows`` gives further encoded training rows (synthetic ones, for example) for
    the fitted preprocessing.
    """
    s = BOOSTER_PRESETS[settings] if isinstance(settings, str) else settings
    pp = fit_preprocess(train, numeric, categorical, scale=False)
    neg, pos = label_counts(train, label)
    pw = s.get("positive_weight") or neg / pos
    w = F.when(F.col(label) == 1, F.lit(float(pw))).otherwise(F.lit(1.0))
    frame = training_frame(train, pp, w, label)
    if more_rows:
        frame = frame.unionByName(more_rows(pp))
    frame = spread(frame, neg + pos)
    colsample = float(s.get("colsample", 1.0))
    gbt = GBTClassifier(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, maxIter=int(s["rounds"]), maxDepth=int(s["depth"]),
        stepSize=float(s["rate"]), minInstancesPerNode=int(s.get("min_rows", 1)),
        subsamplingRate=float(s.get("subsample", 1.0)),
        featureSubsetStrategy="all" if colsample >= 1.0 else str(colsample), seed=seed,
    )
    return Fitted("booster", pp, gbt.fit(frame))


def coefficients(fitted: Fitted) -> list[tuple[str, str | None, str | None, float]]:
    """(term, feature, level, coefficient) of a fitted logistic model, intercept first."""
    m = fitted.model
    out = [("intercept", None, None, float(m.intercept))]
    for (term, feat, level), b in zip(fitted.pp.terms(), m.coefficients.toArray()):
        out.append((term, feat, level, float(b)))
    return out


def fit_model(kind: str, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], **kw) -> Fitted:
    if kind == "baseline":
        return fit_baseline(train)
    if kind == "logistic":
        return fit_logistic(train, numeric, categorical, **kw)
    if kind == "forest":
        return fit_forest(train, numeric, categorical, **kw)
    if kind == "booster":
        return fit_booster(train, numeric, categorical, **kw)
    raise ModelError(f"unknown model kind {kind!r}")


@dataclass
class Calibrator:
    """A fitted score calibrator: Platt parameters or an isotonic map."""

    method: str
    a: float | None = None
    b: float | None = None
    isotonic: object = None

    def apply(self, df: DataFrame, col: str = SCORE) -> DataFrame:
        """``df`` with ``col`` replaced by its calibrated probability."""
        if self.method == "sigmoid":
            f = F.lit(self.a) * F.col(col) + F.lit(self.b)
            return df.withColumn(col, F.lit(1.0) / (F.lit(1.0) + F.exp(f)))
        out = self.isotonic.setFeaturesCol(col).setPredictionCol("_calibrated").transform(df)
        return out.withColumn(col, F.col("_calibrated")).drop("_calibrated")


def fit_sigmoids(scored: DataFrame, folds: Sequence[int]) -> list[Calibrator]:
    """Platt scaling of ``label`` on ``score`` within each of ``folds``; every pass serves all folds."""
    rows = scored.select("fold", F.col(SCORE).alias("x"), F.col(LABEL).alias("y"))
    found = {r["fold"]: r for r in platt_by_fold(rows, folds, "fold", "x", "y", within=True).collect()}
    return [Calibrator("sigmoid", a=found[f]["a"], b=found[f]["b"]) for f in folds]


def fit_calibrator(scored: DataFrame, method: str, score: str = SCORE, label: str = LABEL) -> Calibrator:
    """Fit Platt scaling or isotonic regression of ``label`` on ``score`` over all rows."""
    if method == "sigmoid":
        rows = scored.select(F.lit(-1).alias("fold"), F.col(score).alias("x"), F.col(label).alias("y"))
        p = platt_by_fold(rows, [0], "fold", "x", "y").first()
        return Calibrator("sigmoid", a=p["a"], b=p["b"])
    if method == "isotonic":
        pts = scored.groupBy(F.col(score).cast("double").alias("x")).agg(
            F.count("*").cast("double").alias("w"), F.avg(F.col(label).cast("double")).alias("y")
        )
        model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w", isotonic=True).fit(pts)
        return Calibrator("isotonic", isotonic=model)
    raise ModelError(f"unknown calibration {method!r}")
