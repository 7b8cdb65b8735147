"""Site model: boosted regression trees trained on the heuristic score.

Training cells are the grid cells with more than two places. Each cell gets six
features (activity, synergy, target_density, their two ratios and log activity),
standardised with the population mean and deviation, and a label from the
heuristic score of the chosen mode. Boosted regression trees (100 trees, depth 3,
step 0.1, squared error) fit the label and predict every training cell; the
best-predicted cells are the recommendation.

The trainer is Spark ML's GBTRegressor; ``placelens.operators.model_batches`` fits many
models in one job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.functions.columns import cell_center
from placelens.operators.grid import cell_stats
from placelens.operators.scoring import clamp_zones, normalize_mode
from placelens.sources.tables import publish
from placelens.schema import (
    DEFAULT_ZONES,
    FEATURES,
    GBT_DEPTH,
    GBT_RATE,
    GBT_SEED,
    GBT_TREES,
    ML_MIN_ACTIVITY,
    ML_MIN_CELLS,
)

# Training cells per partition when the model is fitted; small training sets fit
# in one partition, which keeps the per-iteration job overhead of boosting low.
CELLS_PER_PARTITION = 200_000
MAX_BINS = 64


class NotEnoughCells(ValueError):
    """Fewer than ten training cells: no model is trained."""


def training_cells(
    places: DataFrame,
    target: str,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
) -> DataFrame:
    """Cells of ``cell_stats`` with more than two places."""
    cells = cell_stats(places, target, min_lat, max_lat, min_lng, max_lng)
    return cells.where(F.col("activity") > ML_MIN_ACTIVITY)


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def with_features(cells: DataFrame) -> DataFrame:
    """Add synergy_ratio, competition_ratio (denominator at least 1) and log_activity."""
    denom = F.greatest(_d("activity"), F.lit(1.0))
    return cells.withColumns(
        {
            "synergy_ratio": _d("synergy") / denom,
            "competition_ratio": _d("target_density") / denom,
            "log_activity": F.log1p(_d("activity")),
        }
    )


def ml_features(cells: DataFrame) -> DataFrame:
    """The six model features of every training cell."""
    return with_features(cells).select("cell_x", "cell_y", *FEATURES)


def label_expr(mode: str) -> Column:
    """Training label in double from the heuristic score of ``mode`` (unknown acts as smart)."""
    a, s, t = _d("activity"), _d("synergy"), _d("target_density")
    mode = normalize_mode(mode)
    if mode == "opportunity":
        return F.lit(100.0) * s / F.greatest(a, F.lit(1.0)) - F.lit(20.0) * t
    if mode == "competitive":
        return a + F.lit(1.5) * s - t
    return F.lit(0.5) * a + F.lit(1.2) * s - F.lit(4.0) * t


def ml_label(cells: DataFrame, mode: str) -> DataFrame:
    """cell_x, cell_y and the training label of every training cell."""
    return cells.select("cell_x", "cell_y", label_expr(mode).alias("label"))


def feature_moments(features: DataFrame, extra: list[str] = ()) -> dict[str, tuple[float, float]]:
    """Population mean and deviation of each feature, as one aggregate row.

    Columns named in ``extra`` get their (min, max) in the same pass.
    """
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(_d(f)).alias(f"m_{f}"), F.stddev_pop(_d(f)).alias(f"s_{f}")]
    for c in extra:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = features.agg(*aggs).first()
    out = {f: (row[f"m_{f}"] or 0.0, row[f"s_{f}"] or 0.0) for f in FEATURES}
    out.update({c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in extra})
    return out


def scale_features(features: DataFrame, moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Add z_<feature> = (value - mean) / deviation, dividing by 1 when the deviation is 0."""
    moments = moments or feature_moments(features)
    cols = {}
    for f in FEATURES:  # extra entries of ``moments`` are not features
        mean, dev = moments[f]
        cols[f"z_{f}"] = (_d(f) - F.lit(mean)) / F.lit(dev if dev != 0 else 1.0)
    return features.withColumns(cols)


def scaled(cells: DataFrame) -> DataFrame:
    """cell_x, cell_y and the six standardised features."""
    return scale_features(with_features(cells)).select(
        "cell_x", "cell_y", *[f"z_{f}" for f in FEATURES]
    )


@dataclass
class SiteModel:
    """A fitted site model with the cells it was trained on."""

    model: GBTRegressionModel
    cells: DataFrame  # training cells with features, z-features, label and prediction
    n_cells: int
    moments: dict[str, tuple[float, float]]  # mean and deviation of each feature; smallest and largest label

    def importances(self) -> list[tuple[str, float]]:
        return [(f, float(v)) for f, v in zip(FEATURES, self.model.featureImportances.toArray())]


def with_vectors(cells: DataFrame, moments: dict[str, tuple[float, float]]) -> DataFrame:
    """Cells with features, standardised by ``moments`` and assembled for the trees."""
    assembler = VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol="features")
    return assembler.transform(scale_features(cells, moments))


def predict(model: GBTRegressionModel, vectors: DataFrame, moments: dict[str, tuple[float, float]]) -> DataFrame:
    """Cells with their prediction, kept within the training labels: boosting can overshoot them a little."""
    lo, hi = moments["label"]
    kept = F.least(F.greatest("prediction", F.lit(lo)), F.lit(hi))
    return model.transform(vectors).drop("features").withColumn("prediction", kept)


def tree_regressor(
    trees: int = GBT_TREES, depth: int = GBT_DEPTH, rate: float = GBT_RATE, seed: int = GBT_SEED
) -> GBTRegressor:
    """The trainer of every site model; it reads ``features`` and ``label``."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        seed=seed,
        lossType="squared",
        maxBins=MAX_BINS,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
    )


def fit_site_model(
    cells: DataFrame,
    mode: str,
    trees: int = GBT_TREES,
    depth: int = GBT_DEPTH,
    rate: float = GBT_RATE,
    seed: int = GBT_SEED,
) -> SiteModel:
    """Train the boosted-tree model on ``cells`` (training cells of one target).

    The trainer is Spark ML's GBTRegressor at every size. The cells are dealt and sorted
    by their ids first, so the same cells give the same model however they arrive. Raises NotEnoughCells when there are fewer than ten cells.
    """
    prepared = with_features(cells).withColumn("label", label_expr(mode))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    n = prepared.count()
    if n < ML_MIN_CELLS:
        prepared.unpersist()
        raise NotEnoughCells(f"{n} training cells; at least {ML_MIN_CELLS} are needed")
    parts = max(1, math.ceil(n / CELLS_PER_PARTITION))
    moments = feature_moments(prepared, ["label"])
    assembled = with_vectors(prepared, moments)
    ordered = assembled.repartition(parts, "cell_x", "cell_y").sortWithinPartitions("cell_x", "cell_y")
    train = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    model = tree_regressor(trees, depth, rate, seed).fit(train)
    predicted = predict(model, train, moments)
    predicted = publish(predicted, cells.sparkSession, "site_model_cells")
    train.unpersist()
    prepared.unpersist()
    return SiteModel(model=model, cells=predicted, n_cells=n, moments=moments)


def top_zones(site: SiteModel, zones: int | None = DEFAULT_ZONES) -> DataFrame:
    """The ``zones`` cells with the highest prediction (ties by cell_x, cell_y), shaped for output."""
    k = clamp_zones(zones)
    order = [F.desc("prediction"), F.asc("cell_x"), F.asc("cell_y")]
    top = site.cells.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return zone_rows(top.withColumn("n_cells", F.lit(site.n_cells).cast("bigint")))


def zone_rows(ranked: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Ranked cells with features, prediction and n_cells, shaped for output after the columns ``keys``."""
    return ranked.select(
        *keys,
        "rank",
        cell_center("cell_x").alias("center_lat"),
        cell_center("cell_y").alias("center_lng"),
        "activity",
        "synergy",
        "target_density",
        F.bround("synergy_ratio", 3).alias("synergy_ratio"),
        F.bround("competition_ratio", 3).alias("competition_ratio"),
        F.bround("prediction", 4).alias("ml_score"),
        F.when(F.col("suburb").isNull() | (F.col("suburb") == ""), F.lit("Unknown Area"))
        .otherwise(F.col("suburb"))
        .alias("suburb"),
        "n_cells",
    )


def cap_cells(cells: DataFrame, max_cells: int) -> DataFrame:
    """At most ``max_cells`` cells, chosen by a fixed hash order of the cell ids."""
    order = [F.xxhash64("cell_x", "cell_y"), F.col("cell_x"), F.col("cell_y")]
    return cells.orderBy(*order).limit(max_cells)


def ml_recommend(
    places: DataFrame,
    category: str,
    mode: str = "smart",
    zones: int | None = DEFAULT_ZONES,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_lng: float | None = None,
    max_lng: float | None = None,
    max_cells: int | None = None,
) -> tuple[DataFrame, SiteModel]:
    """Best cells for ``category`` by the site model, with the fitted model."""
    cells = training_cells(places, category.strip(), min_lat, max_lat, min_lng, max_lng)
    if max_cells is not None:
        cells = cap_cells(cells, max_cells)
    site = fit_site_model(cells, mode)
    return top_zones(site, zones), site


def feature_importance(site: SiteModel) -> list[tuple[str, float]]:
    """(feature, importance rounded to 4 decimals) for the six features."""
    return [(f, round(v, 4)) for f, v in site.importances()]


def predictions(site: SiteModel) -> DataFrame:
    """Every training cell with its label and unrounded prediction."""
    return site.cells.select("cell_x", "cell_y", "label", F.col("prediction").alias("ml_score"))


# -- a model used again later ---------------------------------------------------


def save_site_model(site: SiteModel, spark: SparkSession, path: str) -> str:
    """Write the trees and the scaling they were trained with to the new folder ``path``; returns it."""
    site.model.save(f"{path}/trees")
    rows = [(name, float(a), float(b)) for name, (a, b) in site.moments.items()]
    spark.createDataFrame(rows, "name string, a double, b double").coalesce(1).write.parquet(f"{path}/scaling")
    return path


def score_with_saved_model(cells: DataFrame, path: str) -> DataFrame:
    """Predictions for ``cells`` (as ``training_cells`` gives them) by the model saved at ``path``.

    A cell's score depends on its own counts alone: the scaling is that of the training cells.
    """
    rows = cells.sparkSession.read.parquet(f"{path}/scaling").collect()
    moments = {r["name"]: (r["a"], r["b"]) for r in rows}
    scored = predict(GBTRegressionModel.load(f"{path}/trees"), with_vectors(with_features(cells), moments), moments)
    return scored.select("cell_x", "cell_y", "activity", "synergy", "target_density", F.col("prediction").alias("ml_score"))
