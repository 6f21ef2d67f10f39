"""Size-bounded training samples, the only rows that these operators collect to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.sources.scratch import stored


def bounded_sample(
    examples: DataFrame, row_size: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect distinct rows in hash order, up to `max_rows` rows and a cumulative `row_size` of `max_bytes`."""
    candidates = examples.filter(row_size <= max_bytes).distinct()
    candidates = stored(
        candidates.withColumns(
            {"_lot": F.xxhash64(*examples.columns), "_size": row_size}
        )
    )
    sizes_by_hash = (
        candidates.select("_lot", "_size").orderBy("_lot").limit(max_rows).toArrow()
    )
    sampled_hashes = sizes_by_hash["_lot"].to_numpy()[
        np.cumsum(sizes_by_hash["_size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    is_sampled = (
        F.col("_lot") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    return (
        candidates.filter(is_sampled).toArrow().sort_by("_lot").select(examples.columns)
    )
