"""Site-model jobs: features, labels, scaling, training, ranking and importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators import changes, ml, model_batches, validation
from placelens.schema import ML_CELL_CAP
from placelens.sources.tables import publish, read_table, replace_table, run_folder


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def ml_features(spark: SparkSession, data_dir: str, target: str = "Cafe") -> DataFrame:
    """The six model features of every training cell for one target."""
    return ml.ml_features(ml.training_cells(_places(spark, data_dir), target))


def ml_label_smart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smart-mode training label of every cafe training cell."""
    return ml.ml_label(ml.training_cells(_places(spark, data_dir), "Cafe"), "smart")


def ml_label_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity-mode training label of every cafe training cell."""
    return ml.ml_label(ml.training_cells(_places(spark, data_dir), "Cafe"), "opportunity")


def ml_label_competitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitive-mode training label of every cafe training cell."""
    return ml.ml_label(ml.training_cells(_places(spark, data_dir), "Cafe"), "competitive")


def ml_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features of every cafe training cell, standardised."""
    return ml.scaled(ml.training_cells(_places(spark, data_dir), "Cafe"))


def ml_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five cafe sites by the site model trained on the smart score."""
    top, _ = ml.ml_recommend(_places(spark, data_dir), "Cafe", "smart", 5)
    return top


def ml_recommend_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five office sites by the site model trained on the opportunity score."""
    top, _ = ml.ml_recommend(_places(spark, data_dir), "Office", "opportunity", 5)
    return top


def ml_recommend_competitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five technology-business sites by the model trained on the competitive score."""
    top, _ = ml.ml_recommend(_places(spark, data_dir), "Technology", "competitive", 5)
    return top


def ml_recommend_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five cafe sites by a model trained on at most 2,000 training cells."""
    top, _ = ml.ml_recommend(_places(spark, data_dir), "Cafe", "smart", 5, max_cells=ML_CELL_CAP)
    return top


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feature in the cafe site model."""
    _, site = ml.ml_recommend(_places(spark, data_dir), "Cafe", "smart", 5)
    return spark.createDataFrame(ml.feature_importance(site), "feature string, importance double")


def ml_predict_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cafe training cell with its smart label and model prediction."""
    _, site = ml.ml_recommend(_places(spark, data_dir), "Cafe", "smart", 5)
    return ml.predictions(site)


def ml_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cafe training cell with its label and the prediction of a model that hasn't seen its area.

    The error of each fold is written to the table ``site_model_errors``.
    """
    found = publish(validation.cross_validate(ml.training_cells(_places(spark, data_dir), "Cafe")), spark, "held_back_predictions")
    replace_table(validation.fold_errors(found), spark, "site_model_errors")
    return found


def ml_recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five cells of one site model per target and mode."""
    return model_batches.ml_recommend_all(_places(spark, data_dir))


def answer_ml_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every accepted model-based site request with a model trained on its own area."""
    return model_batches.answer_ml_requests(_places(spark, data_dir), read_table(spark, data_dir, "site_requests"))


def answer_ml_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances and number of training cells behind every answered model-based request."""
    return model_batches.answer_ml_importances(_places(spark, data_dir), read_table(spark, data_dir, "site_requests"))


def ml_score_updated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cafe site model on the release, save it, and score the cells of the updated places with it."""
    places = _places(spark, data_dir)
    _, site = ml.ml_recommend(places, "Cafe", "smart")
    saved = ml.save_site_model(site, spark, run_folder(spark, "cafe_site_model"))
    merged = publish(changes.apply_updates(places, read_table(spark, data_dir, "place_updates")), spark, "merged_places")
    return ml.score_with_saved_model(ml.training_cells(merged, "Cafe"), saved)
