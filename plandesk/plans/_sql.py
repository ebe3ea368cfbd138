"""Shared SQL fragments for the reports' reference queries.

These SQL queries restate each report in plain SQL over the warehouse
tables registered as views under their own names.  Tests run them in DuckDB
and compare the results with the Spark operators.
"""

CURRENT_PLAN = """
current_plan AS (
  SELECT * EXCLUDE (load_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, key_account_id, fiscal_year, fiscal_month, version_id
      ORDER BY loaded_at DESC, record_id DESC) AS load_rank
    FROM fact_financial_plan)
  WHERE load_rank = 1)"""

CURRENT_POS = """
current_pos AS (
  SELECT * EXCLUDE (load_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, key_account_id, date_id
      ORDER BY loaded_at DESC, record_id DESC) AS load_rank
    FROM fact_pos_weekly)
  WHERE load_rank = 1)"""

DISTINCT_SNAPSHOTS = """
snap AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS copy_rank
    FROM fact_forecast_snapshot)
  WHERE copy_rank = 1)"""
