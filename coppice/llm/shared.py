"""Broadcast this package's objects to executors that do not have the package installed."""

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastHandle[Value]:
    """A broadcast object serialized with its class definition. The caller must limit its size.

    Each Python worker deserializes it once and reuses it across tasks, including memoized state.
    """

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        payload = self._broadcast.value
        if "packed" in payload:
            payload["value"] = cloudpickle.loads(payload.pop("packed"))
        return payload["value"]
