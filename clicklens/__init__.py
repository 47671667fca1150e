"""clicklens: Spark-native analytics and learning-to-rank for search and click logs.

A search log holds one row per item shown in one search. The operators here
profile such a log, clean it, derive per-item and per-search features, split
it without cutting a search in two, build weighted training pairs, train
boosted-tree and neural rankers across a cluster, measure NDCG and write each
search's items best first. Operators take and return DataFrames; column names
are arguments, and the hotel search-log layout is the default preset
(:mod:`clicklens.schema`).
"""

__version__ = "0.1.0"
