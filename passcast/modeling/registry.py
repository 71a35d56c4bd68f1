"""Versioned storage of fitted pipeline models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from passcast import storage


class ModelNotFoundError(FileNotFoundError):
    pass


def save_model(spark: SparkSession, model: PipelineModel, root: str) -> str:
    """Save under ``root/version=...`` and publish; returns the version path."""
    path = f"{root}/version={storage.new_version_id()}"
    model.write().save(path)
    storage.publish(spark, root, path)
    return path


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load a model from a version path or from a model root (its latest version).

    A location holding no saved model raises ``ModelNotFoundError`` naming it.
    """
    path = location
    if not location.rstrip("/").split("/")[-1].startswith("version="):
        path = storage.current_version(spark, location)
    if path is None:
        raise ModelNotFoundError(f"no saved model found at {location}")
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise ModelNotFoundError(f"no saved model found at {location}") from exc
