"""Base classes for preprocessing estimators and their fitted stages."""

from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class ColumnEstimator(Estimator):
    """Base class for estimators that fit parameters for each of ``columns``."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for fitted stages. State is JSON-serializable so Spark can save and load it."""

    state = Param(
        Params._dummy(), "state", "what the stage learned from the training rows"
    )

    # Registry of subclasses by class name, which saved models use to reference their stages.
    kinds: ClassVar[dict[str, type["FittedStage"]]] = {}

    def __init_subclass__(cls):
        super().__init_subclass__()
        cls.kinds[cls.__name__] = cls

    def __init__(self, **learned: Any):
        super().__init__()
        self._set(state=learned)

    @property
    def learned(self) -> dict[str, Any]:
        return self.getOrDefault(self.state)

    @property
    def keeps_table(self) -> bool:
        """Whether part of the fitted state is in a table that must be saved with the stage."""
        return False
