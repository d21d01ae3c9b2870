"""KPI operators: functions from DataFrames to lazy DataFrames.

Every operator reduces its inputs to one row per key (token, client, product)
before joining where the published semantics allow it, so hot keys collapse in
map-side partial aggregation and no join multiplies rows it does not have to.
"""
