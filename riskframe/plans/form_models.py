"""Models trained only on the numeric application columns."""

from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log1p, when

from riskframe.features.application import (
    NUMERIC_COLUMNS,
    load_all_applications,
    load_training_applications,
)
from riskframe.functions.arithmetic import positive_part
from riskframe.functions.literals import create_literal_df
from riskframe.models.learners import Boosted, Forest, Learner, Logistic, Tree
from riskframe.models.scorer import SCORE_COL, Scorer, score_out_of_fold
from riskframe.operators.sampling import lookup_by_class, count_by_class
from riskframe.preprocessing.base import ColumnEstimator
from riskframe.preprocessing.impute import MedianImputer
from riskframe.preprocessing.scale import MatrixPreparer
from riskframe.sources.schemas import LABEL

DEFAULT_LEARNERS = {"logistic": Logistic(), "tree": Tree(), "boosted": Boosted()}


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    preparation: ColumnEstimator,
    learners: Mapping[str, Learner],
) -> DataFrame:
    scorer = Scorer.fit(
        load_training_applications(spark, data_dir), preparation, learners
    )
    return scorer.score(load_all_applications(spark, data_dir))


def decision_tree_scores(
    spark: SparkSession, data_dir: str, tree: Tree = Tree()
) -> DataFrame:
    """Predict each applicant's default probability with a class-weighted decision tree."""
    return _fit_and_score(
        spark, data_dir, MedianImputer(NUMERIC_COLUMNS), {SCORE_COL: tree}
    )


def random_forest_scores(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Predict each applicant's default probability with a class-weighted random forest."""
    return _fit_and_score(
        spark, data_dir, MedianImputer(NUMERIC_COLUMNS), {SCORE_COL: forest}
    )


def model_set_scores(
    spark: SparkSession,
    data_dir: str,
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
) -> DataFrame:
    """Fit all learners on the same rows and return one default probability column per learner."""
    return _fit_and_score(spark, data_dir, MatrixPreparer(NUMERIC_COLUMNS), learners)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, learner: Learner = Boosted(), n_folds: int = 5
) -> DataFrame:
    """Return the out-of-fold default probability for each training applicant."""
    train_df = load_training_applications(spark, data_dir)
    return score_out_of_fold(train_df, MedianImputer(NUMERIC_COLUMNS), learner, n_folds)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, learner: Logistic = Logistic()
) -> DataFrame:
    """Fit a regularised logistic regression and return its coefficients and objective value."""
    train_df = load_training_applications(spark, data_dir)
    scorer = Scorer.fit(train_df, MatrixPreparer(NUMERIC_COLUMNS), {SCORE_COL: learner})
    model = scorer.models[SCORE_COL]
    coefficients = model.coefficients.toArray()

    log_odds = vector_to_array(col("rawPrediction"))[1]
    negative_margin = when(col(LABEL) == 1, -log_odds).otherwise(log_odds)
    # Numerically stable form of log(1 + exp(negative_margin)) that avoids overflow.
    loss = positive_part(negative_margin) + log1p(exp(-F.abs(negative_margin)))
    class_weight = lookup_by_class(
        LABEL, learner.weighting(count_by_class(train_df, LABEL))
    )
    predictions_df = model.transform(scorer.preparation.transform(train_df))
    total_loss = predictions_df.agg(F.sum(class_weight * loss)).collect()[0][0]
    objective = total_loss + learner.penalty * float(coefficients @ coefficients) / 2

    terms = dict(zip(scorer.features, coefficients.tolist())) | {
        "intercept": model.intercept
    }
    rows = (
        {"feature": name, "coefficient": value, "objective": objective}
        for name, value in terms.items()
    )
    return create_literal_df(
        spark, rows, "feature string, coefficient double, objective double"
    )
