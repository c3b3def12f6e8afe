"""Each CSV file is read by a single task, so file size must stay bounded as the table grows."""

from pyspark.sql import functions as F

from panelwright.sources.csv import read_panel_csv, write_panel_csv
from tests.compare import rows


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    panel_df = spark.range(0, 250_010, 1, 1)
    path = tmp_path / "panel"
    write_panel_csv(panel_df, str(path))
    line_counts = [
        len(part.read_bytes().splitlines()) for part in sorted(path.glob("part-*"))
    ]
    assert line_counts == [250_001, 11]
    result_df = read_panel_csv(spark, str(path), panel_df.schema)
    assert rows(result_df.agg(F.count("*"), F.sum("id"))) == [
        (250_010, sum(range(250_010)))
    ]
