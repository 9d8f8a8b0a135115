"""cumulus: weather-observation lakehouse jobs on Apache Spark.

Raw JSON answers of a current-weather API are appended to a raw layer, typed and
de-duplicated into silver observations, and published as a temperature history,
daily statistics per city and a snapshot of each city's latest reading.  Around
that chain sit audits of the raw layer, API monitoring, analytics and streaming
variants of the loads.  Everything is expressed with DataFrames so that Catalyst
plans it and the work spreads over the cluster.
"""

from cumulus.session import configure

__all__ = ["configure"]
