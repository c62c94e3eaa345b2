"""A registry of trained model versions: saved pipelines plus a table of metrics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.schemas import MODEL_VERSION_SCHEMA
from bascule.session import shared_root
from bascule.sources.tables import make_folder


def default_root(spark: SparkSession) -> str:
    """``bascule.registry.dir`` when set, else a ``registry`` folder under the shared root."""
    return spark.conf.get("bascule.registry.dir", None) or f"{shared_root(spark)}/registry"


class ModelRegistry:
    """Model versions by (name, version); each version is a saved ``PipelineModel``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self.table = f"{self.root}/model_versions"

    def versions(self, name: str | None = None) -> DataFrame:
        make_folder(self.spark, self.table)
        df = self.spark.read.schema(MODEL_VERSION_SCHEMA).parquet(self.table)
        return df if name is None else df.where(F.col("name") == name)

    def latest_version(self, name: str) -> int | None:
        row = self.versions(name).agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def model_path(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/{version}"

    def register(self, name: str, model: PipelineModel, accuracy: float, f1_weighted: float,
                 n_train: int, n_test: int, features: list[str], label: str,
                 description: str = "") -> DataFrame:
        """Save ``model`` as the next version of ``name`` and record it; returns the version row."""
        version = (self.latest_version(name) or 0) + 1
        path = self.model_path(name, version)
        model.write().save(path)
        self._save_signature(path, features, label)
        row = self.spark.createDataFrame(
            [(name, version, accuracy, f1_weighted, n_train, n_test, features, label, description, path)],
            MODEL_VERSION_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.table)
        return self.versions(name).where(F.col("version") == version)

    def _save_signature(self, path: str, features: list[str], label: str) -> None:
        """Input and output schema of the model, next to it, as JSON lines."""
        rows = [(f, "input", "double") for f in features]
        rows += [("prediction", "output", "int"), ("probability", "output", "double"), (label, "label", "int")]
        (self.spark.createDataFrame(rows, "column string, role string, type string")
             .coalesce(1).write.mode("errorifexists").json(f"{path}/signature"))

    def signature(self, name: str, version: int) -> DataFrame:
        return self.spark.read.json(f"{self.model_path(name, version)}/signature")

    def load(self, name: str, version: int | None = None) -> tuple[PipelineModel, int]:
        """The saved pipeline of ``version`` (default: the latest)."""
        version = version or self.latest_version(name)
        if version is None:
            raise LookupError(f"no registered version of model {name!r}")
        return PipelineModel.load(self.model_path(name, version)), version
