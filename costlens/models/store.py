"""Saved predictors, one per (search space, target), below a shared folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from costlens.session import output_path


class ModelNotFoundError(FileNotFoundError):
    """No predictor has been saved for the requested search space and target."""


def model_root(spark: SparkSession, tag: str = "default") -> str:
    return output_path(spark, "models", tag)


def model_path(root: str, search_space: str, target: str) -> str:
    return f"{root.rstrip('/')}/{search_space}/{target}"


def save_model(model: PipelineModel, root: str, search_space: str, target: str) -> str:
    path = model_path(root, search_space, target)
    model.write().overwrite().save(path)
    return path


def model_exists(spark: SparkSession, root: str, search_space: str, target: str) -> bool:
    path = model_path(root, search_space, target) + "/metadata"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def load_model(spark: SparkSession, root: str, search_space: str, target: str) -> PipelineModel:
    """Load the saved predictor; a model that was never saved is an error."""
    if not model_exists(spark, root, search_space, target):
        raise ModelNotFoundError(f"no saved model for search space {search_space!r} and target {target!r} in {root}")
    return PipelineModel.load(model_path(root, search_space, target))
