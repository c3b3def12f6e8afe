"""Count and score hashed features of full texts, for models with a fixed number of buckets."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.llm.arrays import frees_memory, list_array, slices
from panelwright.session import repartition_for_parsing

# Maps texts to a flat array of feature bucket indices and each text's offsets into that array.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Limits model size, since a model stores one row of buckets per label.
MAX_LABELS = 256

_SLICE_BYTES = 2**19


def count_features(
    df: DataFrame, featurize: Featurizer, num_buckets: int
) -> dict[str, np.ndarray]:
    """Count the occurrences of each feature bucket in ``text``, grouped by the string ``label``."""

    @frees_memory
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for label in batch["label"].drop_null().unique():
                for chunk in slices(
                    [batch.filter(pc.equal(batch["label"], label))], _SLICE_BYTES
                ):
                    features, _ = featurize(chunk["text"])
                    counts_by_label[label.as_py()] += np.bincount(
                        features, minlength=num_buckets
                    )
                _validate_label_count(len(counts_by_label))
        for label, counts in counts_by_label.items():
            nonzero_buckets = np.flatnonzero(counts)
            labels = pa.repeat(label, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "label": labels,
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )

    partial_counts = repartition_for_parsing(df.select("label", "text"))
    partial_counts = partial_counts.mapInArrow(
        count_partition, "label string, bucket long, n long"
    )
    total_counts = partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    table = total_counts.limit(MAX_LABELS * num_buckets + 1).toArrow()
    labels = sorted(table["label"].unique().to_pylist())
    _validate_label_count(len(labels))
    counts = np.zeros((len(labels), num_buckets), np.int64)
    label_indices = pc.index_in(
        table["label"], pa.array(labels, table["label"].type)
    ).to_numpy()
    counts[label_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
    return dict(zip(labels, counts))


def sum_weights(df: DataFrame, featurize: Featurizer, weights: np.ndarray) -> DataFrame:
    """Replace ``text`` with ``n_features`` and ``sums``, its total weight per ``weights`` row."""
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    @frees_memory
    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            features, offsets = featurize(batch["text"])
            counts = np.diff(offsets)
            sums = np.zeros((len(batch), len(broadcast_weights.value)))
            for i, weight_row in enumerate(broadcast_weights.value):
                sums[counts > 0, i] = np.add.reduceat(
                    weight_row[features], offsets[:-1][counts > 0]
                )
            sums_array = list_array(
                sums.ravel(), np.arange(len(batch) + 1) * sums.shape[1]
            )
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column(
                "n_features", pa.array(counts)
            ).append_column("sums", sums_array)

    score_schema = StructType.fromDDL("n_features long, sums array<double>")
    return repartition_for_parsing(df).mapInArrow(
        score_partition, StructType([*df.drop("text").schema, *score_schema])
    )


def _validate_label_count(num_labels: int) -> None:
    if num_labels > MAX_LABELS:
        raise ValueError(f"A model can have at most {MAX_LABELS} labels")
