"""Site model: features, labels and scaling against SQL; model laws on a real fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root
from placelens.operators import ml
from placelens.operators.grid import cell_stats_all_categories
from placelens.plans import models
from placelens.sources.tables import read_table

WITH_SQL = {
    "ml_features": models.ml_features,
    "ml_label_smart": models.ml_label_smart,
    "ml_label_opportunity": models.ml_label_opportunity,
    "ml_label_competitive": models.ml_label_competitive,
    "ml_scaled": models.ml_scaled,
}


@pytest.fixture(scope="module")
def cafe_model(spark):
    places = read_table(spark, f"{data_root()}/sf0.01", "places")
    return ml.ml_recommend(places, "Cafe", "smart", 5)


def test_importances_do_not_depend_on_the_partitioning(spark):
    cells = ml.training_cells(read_table(spark, f"{data_root()}/sf0.01", "places"), "Cafe")
    found = [ml.fit_site_model(cells.repartition(n), "smart", trees=8).importances() for n in (16, 64)]
    assert found[0] == found[1]


def test_predictions_follow_labels(cafe_model):
    _, site = cafe_model
    p = ml.predictions(site).toPandas()
    assert np.corrcoef(p["label"], p["ml_score"])[0, 1] >= 0.95
    assert p["ml_score"].min() >= p["label"].min()
    assert p["ml_score"].max() <= p["label"].max()


def test_importances_are_shares(cafe_model):
    _, site = cafe_model
    imp = dict(ml.feature_importance(site))
    assert list(imp) == ["activity", "synergy", "target_density", "synergy_ratio", "competition_ratio", "log_activity"]
    assert all(v >= 0 for v in imp.values())
    assert abs(sum(imp.values()) - 1) <= 0.0006


def test_top_zones_are_training_cells(cafe_model):
    top, site = cafe_model
    rows = top.collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    cells = {(round(r["cell_x"] * 0.01 + 0.005, 6), round(r["cell_y"] * 0.01 + 0.005, 6)) for r in site.cells.collect()}
    for r in rows:
        assert (round(r["center_lat"], 6), round(r["center_lng"], 6)) in cells
        assert r["n_cells"] == site.n_cells
        assert r["suburb"]


def test_too_few_cells_is_an_error(spark):
    places = read_table(spark, f"{data_root()}/sf0.01", "places")
    with pytest.raises(ml.NotEnoughCells):
        ml.ml_recommend(places, "Cafe", "smart", 5, min_lat=-1.226, max_lat=-1.224, min_lng=0.294, max_lng=0.296)


def test_capped_training_uses_at_most_the_cap(spark):
    places = read_table(spark, f"{data_root()}/sf0.01", "places")
    cells = ml.training_cells(places, "Cafe")
    capped = ml.cap_cells(cells, 50)
    assert capped.count() == 50
    assert capped.select("cell_x", "cell_y").distinct().count() == 50


def _ml_log(spark, rows):
    # Made-up model requests for the test.
    return spark.createDataFrame(
        rows,
        "request_id long, endpoint string, category string, mode string, "
        "min_lat string, max_lat string, min_lng string, max_lng string, zones string",
    ).withColumns({c: F.lit(None).cast("string") for c in ["country", "state", "row_limit", "open_only"]})


def test_saved_model_scores_cells_alone(spark, cafe_model, tmp_path):
    _, site = cafe_model
    saved = ml.save_site_model(site, spark, str(tmp_path / "model"))
    scored = {(r["cell_x"], r["cell_y"]): r["ml_score"] for r in ml.score_with_saved_model(site.cells.select("cell_x", "cell_y", "activity", "synergy", "target_density"), saved).collect()}
    trained = {(r["cell_x"], r["cell_y"]): r["ml_score"] for r in ml.predictions(site).collect()}
    assert scored == pytest.approx(trained)
    few = site.cells.select("cell_x", "cell_y", "activity", "synergy", "target_density").orderBy("cell_x", "cell_y").limit(3)
    assert all(scored[r["cell_x"], r["cell_y"]] == r["ml_score"] for r in ml.score_with_saved_model(few, saved).collect())
