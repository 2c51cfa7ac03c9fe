"""Catalog of level-0 sources, each with its features, preprocessing and learner."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from riskframe.features import (
    application,
    bureau,
    bureau_profile,
    card,
    installments,
    pos,
    previous,
    previous_profile,
)
from riskframe.models.learners import Boosted, Learner
from riskframe.models.scorer import get_key_and_label_columns
from riskframe.operators.joins import left_join_all
from riskframe.operators.sampling import balanced_weights, positive_weights
from riskframe.preprocessing.base import ColumnEstimator
from riskframe.preprocessing.drop import NULL_COUNT_LIMIT, NullLimit
from riskframe.preprocessing.impute import GapMarker
from riskframe.preprocessing.scale import MatrixPreparer
from riskframe.sources.schemas import APPLICANT_ID
from riskframe.sources.tables import Tables

ENSEMBLE_LEARNER = Boosted(weighting=positive_weights)
STAGE_LEARNER = Boosted(weighting=balanced_weights)

# Takes the tables, the applications to build features for, and the fitted encoders.
FeatureBuilder = Callable[..., DataFrame]


@dataclass(frozen=True)
class Source:
    """A set of applicant features with its own model and its own score table column."""

    name: str
    score_column: str
    recipe: FeatureBuilder
    encoders: Sequence[Callable[[Tables], Transformer]]
    preparation: type[ColumnEstimator]
    learner: Learner


def _make_history_builder(summarize: Callable[..., DataFrame]) -> FeatureBuilder:
    """Return a builder that aggregates, then joins. Applicants with no history get null features."""

    def build_features(
        tables: Tables, applications: DataFrame, *encoders: Transformer
    ) -> DataFrame:
        base_df = applications.select(get_key_and_label_columns(applications))
        return left_join_all(base_df, APPLICANT_ID, summarize(tables, *encoders))

    return build_features


def _build_application_features(
    _: Tables, applications: DataFrame, categories: Transformer
) -> DataFrame:
    return categories.transform(application.with_application_features(applications))


def _build_cleaned_application_features(
    _: Tables, applications: DataFrame, cleaning: Transformer
) -> DataFrame:
    return cleaning.transform(applications)


def _make_ensemble_source(
    name: str, score_column: str, builder: FeatureBuilder, *encoders: Callable
) -> Source:
    return Source(
        name, score_column, builder, encoders, MatrixPreparer, ENSEMBLE_LEARNER
    )


def _make_staged_source(
    name: str, score_column: str, builder: FeatureBuilder, *encoders: Callable
) -> Source:
    return Source(name, score_column, builder, encoders, GapMarker, STAGE_LEARNER)


def make_cleaned_application_source(null_limit: NullLimit = NULL_COUNT_LIMIT) -> Source:
    """Create a source from all application columns except those with more nulls than ``null_limit``."""
    fit_cleaning = partial(application.fit_form_cleaning, null_limit=null_limit)
    return _make_staged_source(
        "cleaned_application", "main", _build_cleaned_application_features, fit_cleaning
    )


CARD = _make_ensemble_source("card", "bal", _make_history_builder(card.summarize_cards))
INSTALLMENT = _make_ensemble_source(
    "installment", "inst", _make_history_builder(installments.summarize_payments)
)
POS = _make_ensemble_source(
    "pos", "pos", _make_history_builder(pos.summarize_pos_loans), pos.fit_pos_statuses
)
BUREAU = _make_ensemble_source(
    "bureau",
    "bureau",
    _make_history_builder(bureau.summarize_bureau),
    bureau.fit_monthly_statuses,
    bureau.fit_credit_categories,
)
PREVIOUS = _make_ensemble_source(
    "previous",
    "prevapp",
    _make_history_builder(previous.summarize_previous),
    previous.fit_previous_categories,
)
APPLICATION = _make_ensemble_source(
    "application", "train", _build_application_features, application.fit_form_categories
)

BUREAU_PROFILE = _make_staged_source(
    "bureau_profile",
    "bureau",
    _make_history_builder(bureau_profile.profile_bureau),
    bureau_profile.fit_status_codes,
    bureau_profile.fit_credit_codes,
)
DELINQUENCY = _make_staged_source(
    "delinquency",
    "installments",
    _make_history_builder(installments.summarize_delinquency),
)
CLEANED_APPLICATION = make_cleaned_application_source()
CARD_EXTENDED = _make_staged_source(
    "card_extended",
    "card",
    _make_history_builder(card.summarize_cards_extended),
    card.fit_card_status_codes,
)
PREVIOUS_PROFILE = _make_staged_source(
    "previous_profile",
    "previous",
    _make_history_builder(previous_profile.profile_previous),
    previous_profile.fit_previous_codes,
)

ENSEMBLE_SOURCES = (CARD, INSTALLMENT, POS, BUREAU, PREVIOUS, APPLICATION)
STAGED_SOURCES = (
    BUREAU_PROFILE,
    DELINQUENCY,
    CLEANED_APPLICATION,
    CARD_EXTENDED,
    PREVIOUS_PROFILE,
)
SOURCES = {source.name: source for source in ENSEMBLE_SOURCES + STAGED_SOURCES}
