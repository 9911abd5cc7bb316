"""Broadcast a model to the executors together with its code."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle and unpickles to the value itself.

    A plain broadcast pickles the class by reference, and a worker may not be able to import it.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
