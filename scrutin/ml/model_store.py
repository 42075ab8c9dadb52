"""Fitted forests kept with their features and class names, each training run as a new version."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scrutin.ml.classify import predict
from scrutin.ml.forest import Forest
from scrutin.sources.store import VersionedTable


@dataclass
class KeptForest:
    """A forest that can predict rows with its feature columns."""

    forest: Forest
    features: list[str]
    classes: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        return predict(self.forest, rows, self.features, self.classes)


class ForestStore:
    """Versions of a forest under one folder; a version becomes current once it is written whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.current = VersionedTable(spark, f"{self.root}/current")

    def keep(self, forest: Forest, features: list[str], classes: DataFrame) -> None:
        folder = f"{self.root}/forests/{uuid.uuid4().hex}"
        forest.save(f"{folder}/forest")
        classes.write.parquet(f"{folder}/classes")
        self.current.write(self.spark.createDataFrame([(folder, list(features))], "folder string, features array<string>"))

    def load(self) -> KeptForest:
        folder, features = self.current.read().first()
        return KeptForest(Forest.load(self.spark, f"{folder}/forest"), features, self.spark.read.parquet(f"{folder}/classes"))
