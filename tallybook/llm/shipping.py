"""Broadcast variables for instances of classes defined in this package."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class CachedBroadcast(Generic[T]):
    """A broadcast of a bounded-size object that each worker process deserializes once and caches across tasks.

    A plain broadcast pickles the object's class by reference, so executors would have to import it. Here the class is
    serialized along with the object.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]
