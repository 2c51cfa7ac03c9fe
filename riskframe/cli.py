"""Run a job from the command line. Job parameters of supported types are exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from riskframe.features import (
    application,
    bureau,
    bureau_profile,
    card,
    installments,
    orders,
    pos,
    previous,
    previous_profile,
)
from riskframe.models.catalog import SOURCES, Source
from riskframe.models.learners import Boosted, Learner, configure_learner
from riskframe.plans import (
    balancing,
    card_refresh,
    data_quality,
    ensemble,
    exploration,
    feature_table,
    form_models,
    grading,
    ingest,
    model_selection,
    preparation,
    ratings,
    source_scores,
    staged,
    tuning,
)
from riskframe.preprocessing.drop import NullLimit
from riskframe.session import get_session
from riskframe.sources.tables import SCHEMA_CONF_KEY
from riskframe.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    ensemble,
    staged,
    source_scores,
    model_selection,
    tuning,
    grading,
    form_models,
    ratings,
    ingest,
    data_quality,
    exploration,
    preparation,
    balancing,
    feature_table,
    application,
    bureau,
    bureau_profile,
    card,
    installments,
    pos,
    previous,
    previous_profile,
    orders,
    card_refresh,
    streaming_jobs,
)


def source_named(name: str) -> Source:
    if name not in SOURCES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(SOURCES)}")
    return SOURCES[name]


def null_limit(text: str) -> NullLimit:
    """Parse a null threshold given as a percentage, such as ``70%``, or as a count."""
    if text.endswith("%"):
        return NullLimit("null_share", float(text[:-1]) / 100)
    return NullLimit("n_null", int(text))


def json_object(text: str) -> dict:
    """Parse a JSON object given inline or as a file path."""
    return json.loads(
        text if text.startswith("{") else Path(text).read_text(encoding="utf-8")
    )


# Keyword arguments to ``add_argument`` for each supported parameter type.
_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    NullLimit: {"type": null_limit, "help": "a count, or a share such as 70%%"},
    Source: {"type": source_named},
    Sequence[Source]: {"type": source_named, "nargs": "+"},
}
_BOOSTING_OPTIONS = {
    "trees": int,
    "rate": float,
    "max_depth": int,
    "max_leaves": int,
    "row_share": float,
    "feature_share": float,
}
_JSON_OPTION = {"type": json_object, "default": {}, "metavar": "JSON"}


def _is_job(function: Callable) -> bool:
    """Check that the function takes a SparkSession first, then only CLI or optional parameters."""
    session_param, *other_params = inspect.signature(function).parameters.values()
    return session_param.annotation is SparkSession and all(
        param.annotation in _OPTION_TYPES or param.default is not param.empty
        for param in other_params
    )


def find_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            option_kwargs = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                _to_option_flag(name),
                required=required,
                default=default,
                **option_kwargs,
            )
        elif isinstance(parameter.default, Learner):
            help_text = 'settings such as {"kind": "boosted", "trees": 50}'
            parser.add_argument(_to_option_flag(name), help=help_text, **_JSON_OPTION)
        elif name == "by_source":
            parser.add_argument(
                _to_option_flag(name),
                help="--learner's settings by source",
                **_JSON_OPTION,
            )
        if name == "learner" and isinstance(parameter.default, Boosted):
            for field, field_type in _BOOSTING_OPTIONS.items():
                parser.add_argument(
                    _to_option_flag(field), type=field_type, default=argparse.SUPPRESS
                )
    parser.add_argument(
        "--schemas", dest="declared", help="DDL by table name", **_JSON_OPTION
    )
    parser.add_argument(
        "--save-to", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def build_job_arguments(options: dict) -> dict:
    """Build the selected job's keyword arguments, converting learner settings to learners."""
    parameters = inspect.signature(options["job"]).parameters
    arguments = {name: value for name, value in options.items() if name in parameters}
    boosting_overrides = {
        field: options[field] for field in _BOOSTING_OPTIONS if field in options
    }
    for name, parameter in parameters.items():
        if isinstance(parameter.default, Learner):
            settings = arguments[name] | (
                boosting_overrides if name == "learner" else {}
            )
            arguments[name] = configure_learner(parameter.default, settings)
    if "by_source" in arguments:
        source_overrides = arguments["by_source"].items()
        arguments["by_source"] = {
            name: configure_learner(arguments["learner"], overrides)
            for name, overrides in source_overrides
        }
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in options["conf"])
    spark_conf |= {
        SCHEMA_CONF_KEY.format(table=name): ddl
        for name, ddl in options["declared"].items()
    }
    result = options["job"](
        get_session(options["master"], spark_conf), **build_job_arguments(options)
    )
    if result is None:
        return
    if options["save_to"]:
        result.write.parquet(options["save_to"])
    else:
        result.show()
