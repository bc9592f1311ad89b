"""Encode overlapping subsets of a table from one shared scan and one compact copy of the data.

Folds and feature sets differ only in the rows and inputs they select and the scaling they apply.
Each input is therefore stored once, unscaled, and tasks filter and scale it batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.functions.sql import array_of
from stayscope.models.terms import Term

_MAX_VALUES_PER_CHUNK = 400_000

# A batch in columnar form: one boolean mask per condition and one value array per input.
Inputs = tuple[np.ndarray, list[np.ndarray]]


@dataclass(frozen=True, eq=False)
class Selection:
    """A row filter on ``table``, with SQL ``inputs`` and their (center, spread) scalings."""

    table: DataFrame
    condition: str
    inputs: Sequence[str]
    scalings: Sequence[tuple[float, float]]

    @classmethod
    def of_terms(
        cls, table: DataFrame, condition: str, terms: Sequence[Term]
    ) -> Selection:
        return cls(
            table, condition, [t.input_sql for t in terms], [t.scaling for t in terms]
        )

    @classmethod
    def of_features(cls, encoded_df: DataFrame, width: int) -> Selection:
        return cls(
            encoded_df,
            "TRUE",
            [f"features[{i}]" for i in range(width)],
            [(0.0, 1.0)] * width,
        )


class SelectionLayout(NamedTuple):
    """The indices of a selection's mask and columns in ``Inputs``, and its scaling parameters."""

    condition_no: int
    column_nos: list[int]
    scalings: Sequence[tuple[float, float]]

    def pick(self, inputs: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected row indices and their transposed design matrix.

        The matrix has an intercept row of ones, followed by one row per scaled feature.
        """
        masks, columns = inputs
        row_indices = np.flatnonzero(masks[self.condition_no])
        matrix = np.empty((1 + len(self.column_nos), len(row_indices)))
        matrix[0] = 1
        for values, column_no, (center, spread) in zip(
            matrix[1:], self.column_nos, self.scalings
        ):
            values[:] = columns[column_no].take(row_indices)
            if (center, spread) != (0, 1):
                values -= center
                values /= spread
        return row_indices, matrix


def build_shared_scan(
    selections: Sequence[Selection], keep: Sequence[str]
) -> tuple[DataFrame, list[SelectionLayout]]:
    """Return a shared projection for selections of the same table, and each selection's layout.

    The projection has the ``keep`` columns and the deduplicated ``meets`` and ``inputs``
    expressions as arrays.
    """
    conditions, inputs = {}, {}
    layouts = [
        SelectionLayout(
            conditions.setdefault(f"({selection.condition}) IS TRUE", len(conditions)),
            [inputs.setdefault(sql, len(inputs)) for sql in selection.inputs],
            selection.scalings,
        )
        for selection in selections
    ]
    array_exprs = f"{array_of(conditions)} AS meets", f"{array_of(inputs)} AS inputs"
    return selections[0].table.selectExpr(*keep, *array_exprs), layouts


def iter_input_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Inputs]]:
    """Yield the output of ``build_shared_scan`` in bounded chunks, each with its ``Inputs``."""
    for batch in filter(len, batches):
        chunk_size = max(1, _MAX_VALUES_PER_CHUNK // len(batch["inputs"][0]))
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            masks, columns = (
                chunk[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(chunk), -1)
                .T.copy()
                for name in ("meets", "inputs")
            )
            yield chunk, (masks, list(map(_downcast, columns)))


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest lossless integer dtype, or return a copy if none fits."""
    with np.errstate(invalid="ignore"):
        for dtype in (np.int8, np.int16, np.int32):
            if ((converted := values.astype(dtype)) == values).all():
                return converted
    return values.copy()
