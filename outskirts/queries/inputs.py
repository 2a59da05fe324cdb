"""Input tables and saved models used by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outskirts.model import ClusterModel, Detector
from outskirts.operators.scoring import fit_detector, fit_detectors
from outskirts.plans.training import SWEEP_CLUSTER_COUNTS
from outskirts.sources.folders import restore_folders
from outskirts.sources.tables import saved_models, table

DEPLOYED_MODEL = "k40"
PREVIOUS_MODEL = "old_k40"
SWEEP_MODELS = tuple(f"k{k}" for k in SWEEP_CLUSTER_COUNTS)


@dataclass(frozen=True)
class Inputs:
    """Loader for the training and test connections, raw lines and saved models in a data directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return table(self.spark, self.data_dir, name)

    @property
    def train(self) -> DataFrame:
        return self.table("train_connections")

    @property
    def test(self) -> DataFrame:
        return self.table("test_connections")

    def raw_folders(self, name: str) -> str:
        """Write a table of raw lines to date-partitioned folders and return the base path."""
        return restore_folders(self.table(name))

    def models(self, *names: str) -> list[ClusterModel]:
        """Load the named models, or all saved models if no names are given."""
        return saved_models(self.spark, self.data_dir, names or None)

    def deployed_model(self) -> ClusterModel:
        return self.models(DEPLOYED_MODEL)[0]

    def detectors(self, *names: str) -> list[Detector]:
        """Build a detector for each selected model, fitting thresholds on the training connections."""
        return fit_detectors(self.train, self.models(*names))

    def deployed_detector(self) -> Detector:
        return fit_detector(self.train, self.deployed_model())
