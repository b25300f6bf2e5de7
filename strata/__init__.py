"""strata: bronze, silver and gold layers for a JSON posts feed, built on Spark DataFrames.

Raw API responses are validated, stamped and landed as date-partitioned line-delimited
JSON (bronze); bronze is read with a fixed schema, deduplicated per post id and upserted
into a current-state table (silver); post counts per user are upserted into an analytics
table (gold). Tables are kept as one Parquet snapshot per run so past states stay readable.
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming"]
