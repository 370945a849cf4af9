"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleProxy(cloudpickle.dumps(value)))


@dataclass
class _PickleProxy:
    """Proxy that unpickles to the wrapped object, since Spark pickles broadcast classes by reference."""

    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)
