"""Merges the small files that frequent loads leave in the fact tables.

The rows of a date are first copied into one merged part, which readers pass
over while the loads' own parts are there (see ``storage.fact_rows``). Each own
part is then taken out of the table in one step, at which its copy counts. So a
reader finds every row once at any moment, and a run that was cut off is made
good by the next. A load that is stored again later has a part of its own again,
which takes the place of its merged rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import FACT_CLUSTER_KEYS, FACT_DATE_COLUMN
from tillroll.sinks.storage import LOAD_ID, MERGED, PART, fact_parts, fact_rows

#: Bytes up to which a business date ends in one file.
FILE_BYTES = 128 << 20


def _write(rows: DataFrame, table: str, path: str) -> None:
    rows.sortWithinPartitions(FACT_DATE_COLUMN[table], PART, *FACT_CLUSTER_KEYS[table]).write.mode("append").partitionBy(
        FACT_DATE_COLUMN[table], PART).parquet(path)


def merge_files(spark: SparkSession, database: str, table: str, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Gives every business date of a fact table as few files as its size allows.

    ``path`` is where the table lies. All values stay, stamps and load ids
    included, and files stay sorted on the cluster keys. Dates that are in order
    are not touched. Files of merged loads are emptied at the end; a reader that
    still uses one then fails and has to start again.
    """
    name, date_col = f"{database}.{table}", FACT_DATE_COLUMN[table]
    files = spark.table(name).select(date_col, PART, "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy(date_col).agg(
        F.count_distinct(PART).alias("parts"), F.count("*").alias("files"), F.ceil(F.sum("file_size") / file_bytes).alias("wanted"))
    dates = {r[0]: r["wanted"] for r in sizes.where("parts > 1 or files > wanted").collect()}
    if not dates:
        return
    replaced = [(str(d), p) for d, parts in fact_parts(spark, name).items() for p in parts if d in set(map(str, dates))]
    # Later merges have greater names.
    number = 1 + max((int(p.split("-")[1]) for _, p in replaced if p.startswith(MERGED)), default=0)
    merged = f"{MERGED}{number:08d}-{uuid.uuid4().hex[:8]}"
    rows = fact_rows(spark, database, table).withColumn(PART, F.lit(merged))
    if small := [d for d, wanted in dates.items() if wanted == 1]:
        _write(rows.where(F.col(date_col).isin(small)).repartition(date_col), table, path)
    for date in dates.keys() - set(small):
        # The load and the stamp split a crowd of equal keys.
        _write(rows.where(F.col(date_col) == F.lit(date)).repartitionByRange(
            dates[date], *FACT_CLUSTER_KEYS[table], LOAD_ID, F.xxhash64(*rows.columns)), table, path)
    part = lambda date, name_of_part: f"PARTITION ({date_col} = DATE'{date}', {PART} = '{name_of_part}')"
    spark.sql(f"ALTER TABLE {name} ADD {' '.join(part(d, merged) for d in dates)}")
    spark.sql(f"ALTER TABLE {name} DROP {', '.join(part(*r) for r in replaced)}")
    # The parts are out of the table; an empty row each takes the place of their files.
    emptied = spark.createDataFrame(replaced, f"{date_col} string, {PART} string").withColumn(date_col, F.col(date_col).cast("date"))
    spark.createDataFrame([], spark.table(name).schema).unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(date_col, PART).parquet(path)
    spark.catalog.refreshTable(name)
