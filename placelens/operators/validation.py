"""Honest error of the site model: predictions for map areas that a model has not seen.

Neighbouring cells are alike, so cells held back one by one would be judged by their own
surroundings. Whole 1-degree tiles are held back instead.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.boxes import tile_of
from placelens.operators.ml import NotEnoughCells, fit_site_model, label_expr, predict, with_features, with_vectors
from placelens.schema import ML_MIN_CELLS
from placelens.sources.tables import publish

FOLDS = 5
TILE = ["tile_x", "tile_y"]


def with_folds(cells: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Training cells with their fold, 1 to ``folds``; tiles are dealt from the largest down, so folds are about equal.

    Raises NotEnoughCells for fewer than ten cells or fewer tiles than folds.
    """
    tiled = cells.withColumns({"tile_x": tile_of("cell_x"), "tile_y": tile_of("cell_y")})
    tiles = publish(tiled.groupBy(*TILE).agg(F.count("*").alias("cells")), cells.sparkSession, "model_tiles")
    total = tiles.agg(F.count("*").alias("tiles"), F.sum("cells").alias("cells")).first()
    if total["tiles"] < folds or total["cells"] < ML_MIN_CELLS:
        raise NotEnoughCells(f"{total['cells'] or 0} training cells in {total['tiles']} tiles; at least {ML_MIN_CELLS} in {folds} are needed")
    # The globe has 64,800 tiles at most, which bounds this ranking.
    place = F.row_number().over(Window.orderBy(F.desc("cells"), *TILE)) - 1
    dealt = tiles.select(*TILE, (place % folds + 1).cast("int").alias("fold"))
    return tiled.join(F.broadcast(dealt), TILE).drop(*TILE)


def cross_validate(cells: DataFrame, mode: str = "smart", folds: int = FOLDS) -> DataFrame:
    """Every training cell with its fold, label, and the prediction of the model fitted on all other folds."""
    known = publish(with_folds(cells, folds), cells.sparkSession, "model_folds")

    def judge(fold: int) -> DataFrame:
        site = fit_site_model(known.where(F.col("fold") != fold), mode)
        held_back = with_features(known.where(F.col("fold") == fold)).withColumn("label", label_expr(mode))
        return predict(site.model, with_vectors(held_back, site.moments), site.moments).select("cell_x", "cell_y", "fold", "label", "prediction")

    with ThreadPool(folds) as pool:
        found = pool.map(judge, range(1, folds + 1))
    every = found[0]
    for one in found[1:]:
        every = every.unionByName(one)
    return every


def fold_errors(predictions: DataFrame) -> DataFrame:
    """Number of cells and root mean squared error of each fold."""
    error = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))
    return predictions.groupBy("fold").agg(F.count("*").alias("cells"), error.alias("rmse"))
