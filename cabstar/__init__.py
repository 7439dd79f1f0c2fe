"""cabstar: a Spark-native trip warehouse.

Raw trip records arrive as paged API responses or as an at-least-once record
stream. cabstar validates them against a typed record contract, lands them in
an append-only table, builds a star schema (five dimensions and a fact) plus a
JSON document table, loads all of them incrementally with high-water marks,
runs data-quality checks, and answers reports, ad-hoc SQL and exports.

Everything is expressed with the DataFrame, Spark SQL and Structured Streaming
APIs so that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
