"""Incremental roll-ups that can be persisted and updated without rereading the source rows.

A state holds the partial aggregates from which a group's features are computed. Merging the
states of any number of batches gives the same state as aggregating all their rows at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.literals import quoted
from riskframe.operators.cleaning import nullify_non_finite
from riskframe.operators.rollup import COUNT, MAX, MEAN, MIN, SIZE, SUM, VAR, Feature

# Within-state plus between-state sum of squared deviations. The second term uses co-moments to
# avoid the catastrophic cancellation that comes with subtracting sums of squares.
_MERGE_SQUARED_DEVIATIONS_SQL = """
    sum({squares}) + regr_sxy({sum}, try_divide({sum}, {count}))
    - try_divide(sum({sum}), sum({count})) * regr_sxy({count}, try_divide({sum}, {count}))
"""

# Partial aggregate -> (SQL to compute it from rows, SQL to merge it across states).
_PARTIAL_AGGREGATE_SQL = {
    "size": ("count(*)", "sum({size})"),
    "count": ("count({value})", "sum({count})"),
    "min": ("min({value})", "min({min})"),
    "max": ("max({value})", "max({max})"),
    "sum": ("sum({value})", "sum({sum})"),
    "squares": ("var_pop({value}) * count({value})", _MERGE_SQUARED_DEVIATIONS_SQL),
}

# Statistic -> (required partial aggregates, SQL to compute the final value from them).
_FINAL_AGGREGATE_SQL = {
    SIZE: (["size"], "{size}"),
    COUNT: (["count"], "{count}"),
    MIN: (["min"], "{min}"),
    MAX: (["max"], "{max}"),
    SUM: (["sum"], "coalesce({sum}, 0)"),
    MEAN: (["sum", "count"], "try_divide({sum}, {count})"),
    VAR: (
        ["squares", "sum", "count"],
        "CASE WHEN {count} > 1 THEN greatest({squares}, 0) / ({count} - 1) END",
    ),
}


def _render_sql_template(template: str, column: str | None) -> str:
    state_columns = {
        agg_name: quoted(f"{column or 'rows'}__{agg_name}")
        for agg_name in _PARTIAL_AGGREGATE_SQL
    }
    return template.format(value=quoted(column or ""), **state_columns)


@dataclass(frozen=True)
class MergeableRollup:
    """Mergeable aggregation state for ``features``, which must be basic, unfiltered statistics."""

    features: Sequence[Feature]

    def __post_init__(self):
        for feature in self.features:
            if (
                feature.statistic not in _FINAL_AGGREGATE_SQL
                or feature.subset.condition is not None
            ):
                raise ValueError(
                    f"The feature {feature.name} cannot be merged from states."
                )

    def from_rows(self) -> list[Column]:
        """Return the aggregates that compute a group's state from batch or streaming rows."""
        return [
            self._state(column, agg_name, _PARTIAL_AGGREGATE_SQL[agg_name][0])
            for column, agg_name in self._parts()
        ]

    def from_states(self) -> list[Column]:
        """Return the aggregates that merge a group's states into one."""
        return [
            self._state(column, agg_name, _PARTIAL_AGGREGATE_SQL[agg_name][1])
            for column, agg_name in self._parts()
        ]

    def finish(self, states_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the final features, matching the output of `roll_up`."""
        feature_exprs = [
            f"{_render_sql_template(_FINAL_AGGREGATE_SQL[f.statistic][1], f.column)} AS {quoted(f.name)}"
            for f in self.features
        ]
        return nullify_non_finite(
            states_df.selectExpr(*map(quoted, keep), *feature_exprs)
        )

    def _parts(self) -> list[tuple[str | None, str]]:
        required_aggs = (
            (f.column, agg_name)
            for f in self.features
            for agg_name in _FINAL_AGGREGATE_SQL[f.statistic][0]
        )
        return list(dict.fromkeys(required_aggs))

    @staticmethod
    def _state(column: str | None, agg_name: str, template: str) -> Column:
        return expr(_render_sql_template(f"{template} AS {{{agg_name}}}", column))
