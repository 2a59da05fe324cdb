"""K-means anomaly detection on Spark: find rows that are far from their cluster center."""

import sys

from pyspark import cloudpickle

from outskirts.model import ClusterModel, Detector, Encoding, FeatureSpec

__all__ = ["ClusterModel", "Detector", "Encoding", "FeatureSpec"]

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
