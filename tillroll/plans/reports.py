"""The published reports, built from the stored fact tables and kept as tables of their own.

Nobody who reads a report or refreshes it parses messages. A refresh writes a
report beside the earlier one and then points its table there in one step, so
readers see either the old report or the new one, never a part.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.customers import current_customer_rows
from tillroll.plans.activity import session_steps_of
from tillroll.plans.sales import customer_sales_of, delivered_orders_by_country_of, product_returns_of, product_sales_of
from tillroll.sinks.storage import fact_rows


class Report(NamedTuple):
    """The fact table a report reads, how it is built from it and the current customers, and its main measure."""

    fact: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    measure: str


REPORTS = {
    "delivered_orders_by_country": Report("fact_order_header", lambda fact, _: delivered_orders_by_country_of(fact), "delivered_orders"),
    "product_sales": Report("fact_order_item", lambda fact, _: product_sales_of(fact), "total_revenue"),
    "customer_sales": Report("fact_order", customer_sales_of, "total_revenue"),
    "product_returns": Report("fact_inventory", lambda fact, _: product_returns_of(fact), "n_returns"),
    "session_steps": Report("fact_user_activity", lambda fact, _: session_steps_of(fact), "step_in_session"),
}


def report_table(database: str, name: str) -> str:
    return f"{database}.report_{name}"


def refresh(spark: SparkSession, database: str, customers: DataFrame, location: str) -> None:
    """Builds every report anew from the fact tables of ``database`` and publishes it there.

    ``customers`` is the customer export with all versions. The reports' files
    lie under ``location``, each refresh in folders of its own.
    """
    names = current_customer_rows(customers, ["customer_name"]).select("customer_id", "customer_name")
    for name, report in REPORTS.items():
        path = f"{location}/{name}/{uuid.uuid4().hex}"
        rows = report.build(fact_rows(spark, database, report.fact), names)
        rows.write.parquet(path)
        table = report_table(database, name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)


def summary(spark: SparkSession, database: str) -> DataFrame:
    """Rows and the sum of the main measure of each published report."""
    return reduce(DataFrame.union, [
        spark.table(report_table(database, name)).agg(
            F.lit(name).alias("report"), F.count("*").alias("rows"),
            F.coalesce(F.sum(F.col(report.measure).cast("decimal(38,9)")), F.lit(0)).cast("decimal(38,9)").alias("total"))
        for name, report in REPORTS.items()])
