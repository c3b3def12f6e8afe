"""Per-task I/O and memory usage must stay bounded as tables grow."""

import numpy as np
import pyarrow.parquet as pq
from panelwright.sources.datasets import write_series_store


def test_series_store_limits_row_group_size(spark, tmp_path):
    blocks_df = spark.range(0, 1000, 1, 1).selectExpr(
        "'train' split", "id", "0 block", "array(1d) y"
    )
    assert (
        write_series_store(blocks_df, ["id"], str(tmp_path / "store")).count() == 1000
    )
    [metadata] = map(pq.read_metadata, tmp_path.glob("store/*/*.parquet"))
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups))
        <= 256
    )
