"""Reference dimensions: customer export, product catalogue, warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.bus import table_path


def read_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "dim_customer"))


def read_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "dim_product"))


def read_dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "dim_warehouse"))
