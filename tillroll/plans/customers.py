"""Customer dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.customers import current_customer_rows, customer_history
from tillroll.session import use_utc
from tillroll.sources.dims import read_dim_customer

# Reference SQL (DuckDB dialect, over a view named dim_customer) stating what
# the two customer jobs return; tests compare the Spark jobs with it.
CURRENT_CUSTOMER_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_ts DESC) AS rn,
         count(DISTINCT updated_ts) OVER (PARTITION BY customer_id) AS versions
  FROM dim_customer
)
SELECT customer_id, customer_name, segment, country, signup_date, updated_ts, versions
FROM ranked WHERE rn = 1
"""

CUSTOMER_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT customer_id, customer_name, segment, country, updated_ts FROM dim_customer
)
SELECT customer_id, customer_name, segment, country, updated_ts AS valid_from,
       lead(updated_ts) OVER (PARTITION BY customer_id ORDER BY updated_ts) AS valid_to,
       lead(updated_ts) OVER (PARTITION BY customer_id ORDER BY updated_ts) IS NULL AS is_current
FROM versions
"""


def current_customers(spark: SparkSession, data_dir: str, attributes: list[str] | None = None) -> DataFrame:
    """The customer export reduced to one current row per customer."""
    use_utc(spark)
    return current_customer_rows(read_dim_customer(spark, data_dir), attributes)


def customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_customers(spark, data_dir)


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing customer dimension with validity intervals."""
    use_utc(spark)
    return customer_history(read_dim_customer(spark, data_dir))
