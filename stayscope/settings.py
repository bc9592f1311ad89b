"""Size limits read from the Spark session configuration.

These affect how work is partitioned, not the results. The exception is the cell size of the
approximate nearest-neighbour search, whose results may vary within its audited accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per window partition or join key before it is split across tasks.
GROUP_ROWS = IntSetting("spark.stayscope.groupRows", 500_000)

# Maximum number of slices. Bounds the table of slice totals, which is processed by a single task.
MAX_SLICES = IntSetting("spark.stayscope.maxSlices", 50_000)

# Target rows per ID range partition of a stored table. A merge rewrites the affected partitions.
RANGE_ROWS = IntSetting("spark.stayscope.rangeRows", 1_000_000)

# Maximum measured size at which a join side is broadcast instead of shuffled.
BROADCAST_BYTES = IntSetting("spark.stayscope.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows in a parameter table (model terms, scenarios, categories) inlined into a query plan.
PARAMETER_ROWS = IntSetting("spark.stayscope.parameterRows", 100_000)

# Number of points the nearest-neighbour search compares pairwise within one task.
NEIGHBOUR_CELL_ROWS = IntSetting("spark.stayscope.neighbourCellRows", 2_048)
