"""Save and load a model's fitted pipelines.

``PipelineModel.save`` starts Python workers and a job for every Python stage. The fitted state of
those stages is small, so this module stores it in a single human-readable JSON manifest. Only
MLlib stages and stages that hold a table are saved with their own writers.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from riskframe.functions.literals import create_literal_df
from riskframe.preprocessing.base import FittedStage

# A model component is a fitted stage, a fitted pipeline, or a plain name.
ModelComponent = Transformer | str


def save_components(components: Mapping[str, ModelComponent], path: str) -> None:
    """Save to a directory that must not exist yet. The manifest is written last to mark success."""
    external_stages: list[Transformer] = []

    def serialize(component: ModelComponent) -> Any:
        if isinstance(component, str):
            return component
        if isinstance(component, PipelineModel):
            return [serialize(stage) for stage in component.stages]
        if isinstance(component, FittedStage) and not component.keeps_table:
            return {"stage": type(component).__name__, "learned": component.learned}
        external_stages.append(component)
        return {"saved_apart": len(external_stages) - 1}

    manifest = json.dumps(
        {name: serialize(component) for name, component in components.items()}
    )
    PipelineModel(external_stages).save(f"{path}/stages")
    manifest_df = create_literal_df(
        SparkSession.active(), [{"value": manifest}], "value string"
    )
    manifest_df.write.text(f"{path}/manifest")


def load_components(path: str) -> dict[str, ModelComponent]:
    """Load the components saved by `save_components`."""
    manifest = json.loads(
        SparkSession.active().read.text(f"{path}/manifest").first().value
    )
    external_stages = PipelineModel.load(f"{path}/stages").stages

    def deserialize(entry: Any) -> ModelComponent:
        if isinstance(entry, str):
            return entry
        if isinstance(entry, list):
            return PipelineModel([deserialize(stage) for stage in entry])
        if "saved_apart" in entry:
            return external_stages[entry["saved_apart"]]
        return FittedStage.kinds[entry["stage"]](**entry["learned"])

    return {name: deserialize(entry) for name, entry in manifest.items()}
