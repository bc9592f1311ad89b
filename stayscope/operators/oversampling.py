"""Balance classes with SMOTE, which interpolates between neighbouring minority-class rows.

Chawla, Bowyer, Hall and Kegelmeyer, "SMOTE: Synthetic Minority Over-sampling Technique", 2002.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscope.functions.draws import uniform
from stayscope.operators.neighbours import N_NEIGHBOURS, find_nearest_neighbours
from stayscope.operators.splits import number_in_shuffled_order
from stayscope.schema import ID, SEED
from stayscope.sources.tables import create_small_df
from stayscope.sources.workspace import checkpoint

_SAMPLE_SCHEMA = (
    f"sample_no bigint, label int, {ID} bigint, neighbour_id bigint, gap double, "
    "features array<double>"
)


@dataclass(frozen=True)
class MinorityClass:
    """The minority label, its row count, and the number of synthetic rows needed for balance."""

    label: int
    n_rows: int
    n_synthetic: int

    @classmethod
    def of(cls, class_sizes: Mapping[int, int]) -> MinorityClass:
        """Identify the minority class (label 1 on a tie). Interpolation needs at least two rows."""
        n_negatives = class_sizes.get(0, 0)
        n_positives = class_sizes.get(1, 0)
        n_rows = min(n_negatives, n_positives)
        return cls(
            int(n_positives <= n_negatives),
            n_rows,
            abs(n_negatives - n_positives) if n_rows >= 2 else 0,
        )

    def rows(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.filter(f"label = {self.label}").select(
            ID, "label", "features"
        )


def generate_synthetic_rows(
    encoded_df: DataFrame, class_sizes: Mapping[int, int], seed: int = SEED
) -> DataFrame:
    """Generate the synthetic rows needed to balance ``encoded_df`` (ID, ``label``, ``features``).

    Source rows are chosen round-robin from the shuffled minority class, and each cycles through
    its neighbours. This uses the rows about equally often and avoids skewed join keys.
    """
    spark = encoded_df.sparkSession
    minority = MinorityClass.of(class_sizes)
    if minority.n_synthetic == 0:
        return create_small_df(spark, [], _SAMPLE_SCHEMA)
    n_rows = minority.n_rows
    minority_df = minority.rows(encoded_df)
    minority_sizes = {minority.label: n_rows}
    points = checkpoint(
        number_in_shuffled_order(minority_df, minority_sizes, {"seat": "TRUE"}, seed)
    )
    neighbours = find_nearest_neighbours(points, n_rows, seed=seed)
    n_neighbours = min(N_NEIGHBOURS, n_rows - 1)
    samples = spark.range(minority.n_synthetic).selectExpr(
        "id + 1 AS sample_no",
        f"id % {n_rows} AS seat",
        f"INT((id % {n_rows} + id div {n_rows}) % {n_neighbours}) + 1 AS neighbour_rank",
        f"{uniform('id', seed, 'gap')} AS gap",
    )
    neighbour_features = points.selectExpr(
        f"{ID} AS neighbour_id", "features AS target"
    )
    # Force sort-merge joins: Spark estimates these tables' sizes from their compressed files and
    # would otherwise broadcast them.
    return (
        samples.join(points.select("seat", ID).hint("merge"), "seat")
        .join(neighbours.hint("merge"), [ID, "neighbour_rank"])
        .join(neighbour_features.hint("merge"), "neighbour_id")
        .join(points.drop(ID).hint("merge"), "seat")
        .selectExpr(
            "sample_no",
            "label",
            ID,
            "neighbour_id",
            "gap",
            "zip_with(features, target, (own, other) -> own + gap * (other - own)) AS features",
        )
    )
