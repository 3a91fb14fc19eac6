"""Intermediate results kept in shared storage."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from tillroll.session import materialize


def test_stored_results_avoid_the_codec_that_fails_to_read_back(spark):
    # A large LZ4_RAW file failed with "all input must be consumed", although it could be read later.
    stored = materialize(spark.range(10), "codec")
    assert stored.count() == 10
    files = [f for folder in stored.inputFiles() for f in glob.glob(folder.removeprefix("file://"))]
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "SNAPPY" for f in files)
