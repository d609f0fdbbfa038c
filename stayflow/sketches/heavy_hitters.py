"""Single-pass heavy hitter detection with minimal shuffle.

Each task builds a Misra-Gries summary of its partition. The merged summaries undercount an ID by
at most the total row count divided by the number of counters, and never overcount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stayflow.sources.scratch import materialize_measured


def heavy_hitters(df: DataFrame, key: str, min_support: float = 0.001) -> DataFrame:
    """Return frequent values of the bigint ``key``, with ``approx_rows`` and exact ``total_rows``.

    The threshold is ``min_support`` times the non-null row count. IDs that reach it are always
    included, IDs below 75% of it never are, and counts are underestimated by at most 25% of it.
    """
    num_counters = math.ceil(4 / min_support)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        row_count = 0
        for batch in batches:
            row_count += batch.num_rows
            ids, inverse_indices = np.unique(
                np.append(ids, batch.column(0)), return_inverse=True
            )
            weights = np.append(counts, np.ones(batch.num_rows))
            counts = np.bincount(inverse_indices, weights).astype(np.int64)
            if len(ids) > num_counters:
                counts -= np.partition(counts, -num_counters - 1)[-num_counters - 1]
                ids, counts = ids[counts > 0], counts[counts > 0]
        # Assign the discarded counts to a null ID so that the total row count stays exact.
        keys = pa.array([*ids.tolist(), None], pa.int64())
        yield pa.record_batch(
            [keys, np.append(counts, row_count - counts.sum())], [key, "rows"]
        )

    non_null_df = df.filter(col(key).isNotNull()).select(col(key).cast("bigint"))
    summaries = non_null_df.mapInArrow(
        summarize_partition, f"{key} bigint, rows bigint"
    )
    estimates = summaries.groupBy(key).agg(F.sum("rows").alias("approx_rows"))
    estimates, metrics = materialize_measured(estimates, total=F.sum("approx_rows"))
    total = lit(metrics["total"]).cast("bigint")
    is_frequent = col(key).isNotNull() & (
        col("approx_rows") >= total * (0.75 * min_support)
    )
    return estimates.filter(is_frequent).withColumn("total_rows", total)
