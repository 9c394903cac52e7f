"""parkcast: car-park occupancy analytics and prediction on Apache Spark.

The package turns a city's free-space feed into typed readings, features and
occupancy models, scores prediction requests in batch or as a stream, keeps
broker-style entity state with change notifications, and reports on the
prediction history.  Every job is a DataFrame transformation, so Catalyst
plans it and the same code runs on a laptop or a large cluster.
"""

__all__ = ["session", "tables"]
