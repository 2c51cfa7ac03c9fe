"""Categorical encoding for history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.missing import TEXT_PLACEHOLDERS
from riskframe.operators.joins import look_up
from riskframe.preprocessing.encode import CategoryCodes, CategoryEncoder
from riskframe.sources.schemas import APPLICANT_ID
from riskframe.sources.tables import Tables


def fit_training_codes(
    tables: Tables, history: DataFrame, columns: Sequence[str]
) -> CategoryCodes:
    """Fit category codes on training applicants' rows only, treating placeholders as missing."""
    training_ids = tables["application_train"].select(APPLICANT_ID)
    categories_df = history.select(APPLICANT_ID, *columns)
    if len(columns) == 1:
        # With one column most rows are duplicates, so deduplicate first to reduce the join shuffle.
        train_df = categories_df.distinct().join(
            training_ids, APPLICANT_ID, "left_semi"
        )
    else:
        train_df = look_up(categories_df, training_ids, APPLICANT_ID, "left_semi")
    return CategoryEncoder(columns, ignore=TEXT_PLACEHOLDERS).fit(train_df)
