"""Preprocessing steps that are fitted on training data and can then be applied to any other data.

Every step is a ``pyspark.ml`` estimator. Fitting is a distributed aggregation over all columns at
once. The fitted stage is a projection that supports streaming and can be saved with a pipeline.
"""

from riskframe.preprocessing.drop import NullLimit, SparseColumnDropper
from riskframe.preprocessing.encode import CategoryEncoder, OneHotEncoder
from riskframe.preprocessing.impute import (
    GapMarker,
    MeanImputer,
    MedianImputer,
    ModeImputer,
    RoleImputer,
)
from riskframe.preprocessing.pca import VarianceReducer
from riskframe.preprocessing.ridge import RegressionImputer
from riskframe.preprocessing.scale import MatrixPreparer, MinMaxScaler, Standardizer

__all__ = [
    "CategoryEncoder",
    "GapMarker",
    "MatrixPreparer",
    "MeanImputer",
    "MedianImputer",
    "MinMaxScaler",
    "ModeImputer",
    "NullLimit",
    "OneHotEncoder",
    "RegressionImputer",
    "RoleImputer",
    "SparseColumnDropper",
    "Standardizer",
    "VarianceReducer",
]
