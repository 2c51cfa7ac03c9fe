"""Drop columns that have too many nulls to be useful for training."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskframe.functions.literals import quoted
from riskframe.operators.profiling import missing_counts
from riskframe.preprocessing.base import ColumnEstimator, FittedStage


@dataclass(frozen=True)
class NullLimit:
    """Null threshold for a column, as a fraction of rows or an absolute count."""

    measure: Literal["null_share", "n_null"]
    limit: float

    def exceeded(self) -> Column:
        """Return a predicate matching the `missing_counts` rows that exceed the threshold."""
        return coalesce(col(self.measure) > self.limit, lit(False))


NULL_SHARE_LIMIT = NullLimit("null_share", 0.7)
NULL_COUNT_LIMIT = NullLimit("n_null", 170_000)


class SparseColumnDropper(ColumnEstimator):
    """Finds the columns whose nulls in the training data exceed ``limit``."""

    def __init__(self, columns: Sequence[str], limit: NullLimit = NULL_SHARE_LIMIT):
        super().__init__(columns)
        self.limit = limit

    def _fit(self, dataset: DataFrame) -> "DropColumns":
        null_counts = missing_counts(dataset.select(*map(quoted, self.columns)))
        return DropColumns.over_limit(null_counts, self.limit)


class DropColumns(FittedStage):
    """Drops the columns selected during fitting."""

    @classmethod
    def over_limit(cls, null_counts: DataFrame, limit: NullLimit) -> "DropColumns":
        """Create a stage that drops the columns exceeding ``limit`` in `missing_counts` output."""
        return cls(
            dropped=[
                row.column_name
                for row in null_counts.filter(limit.exceeded()).collect()
            ]
        )

    @property
    def dropped(self) -> list[str]:
        return self.learned["dropped"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.dropped)


def restore_dropped_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Select and cast the columns in ``column_types``, restoring dropped ones as all-null columns.

    This keeps a published table's schema stable regardless of the training data.
    """
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in column_types.items()
        )
    )
