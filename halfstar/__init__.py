"""halfstar: user-item rating analytics on Spark.

The library reads rating logs and movie catalogs, derives time, title and
genre features, profiles and aggregates them, makes repeatable stratified
splits, fits additive baseline rating models (a global mean plus movie, user
and genre effects) and scores them by RMSE. Every operator takes and returns
Spark DataFrames; the jobs in ``halfstar.plans`` wire them together over a
folder of Parquet tables and write their intermediate tables to a shared
work folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
__version__ = "0.1.0"
