"""Jobs and reports over the bronze, silver and gold layers.

Each public job takes (spark, tables_dir) and reads its inputs as Parquet tables named
post_feed, bronze_lines, api_payloads, silver_history, gold_history and load_runs in
that folder; the building blocks it composes take DataFrames and can be reused with
any storage.
"""
