"""Command-line entry point for all jobs: ``python -m saletide JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from saletide.forecasting.daily_sales import RolloutRules
from saletide.learning.spec import (
    LARGE,
    MEDIUM,
    QUICK,
    SMALL,
    TreeSize,
    with_default_regularisation,
)
from saletide.plans import (
    bucket_models,
    cleaning,
    collection,
    cross_shop,
    daily,
    deployment,
    evaluation,
    features,
    game_models,
    pooled_models,
    profiling,
    sale_patterns,
    streams,
)
from saletide.plans.families import MODEL_FAMILIES
from saletide.session import build_session
from saletide.sources.sinks import write_table

JOB_MODULES = (
    collection,
    cleaning,
    profiling,
    daily,
    features,
    bucket_models,
    game_models,
    pooled_models,
    deployment,
    evaluation,
    cross_shop,
    sale_patterns,
    streams,
)
TREE_SIZES = {
    "full": None,
    "quick": QUICK,
    "small": SMALL,
    "medium": MEDIUM,
    "large": LARGE,
}

# argparse settings for each job parameter exposed on the command line.
_OPTIONS = {
    "app_ids": {"nargs": "+", "help": "the games to forecast"},
    "as_of": {"type": date.fromisoformat, "help": "the day to forecast from"},
    "confidence": {"type": float, "help": "the share of the errors that a band covers"},
    "families": {
        "nargs": "+",
        "choices": MODEL_FAMILIES,
        "help": "the model families to run",
    },
    "file_format": {
        "choices": ("parquet", "csv"),
        "help": "the format of the written table",
    },
    "first_day": {"type": date.fromisoformat, "help": "the day of the first release"},
    "interval_days": {"type": int, "help": "the days from one release to the next"},
    "labelled_only": {
        "action": "store_true",
        "help": "score only the days that a sale is known to follow",
    },
    "last_day": {"type": date.fromisoformat, "help": "the last day for a release"},
    "model_dir": {"help": "use the models saved here instead of training"},
    "n_games": {"type": int, "help": "how many games to list"},
    "n_sales": {"type": int, "help": "how many sales to forecast"},
    "n_series": {"type": int, "help": "how many series to list"},
    "n_weeks": {"type": int, "help": "how many weeks to look ahead"},
    "point_in_time": {"action": "store_true", "help": "let no feature look ahead"},
    "report": {"help": "check this forecast report instead of issuing one"},
    "resamples": {"type": int, "help": "how many histories to draw for each game"},
    "seed": {"type": int, "help": "the seed of all sampling"},
    "share": {"type": float, "help": "the share of the history to train on"},
    "size": {
        "choices": TREE_SIZES,
        "default": "full",
        "help": "the size of the trees (default: each family's own)",
    },
    "table": {
        "choices": streams.TABLES,
        "help": "the kind of table in the input folder",
    },
    "within_days": {
        "type": int,
        "help": "count a day as a positive only if a sale starts within so many",
    },
}
# Option groups that are each combined into a single job parameter.
_SIZE_OPTIONS = {
    "regularised": {
        "action": "store_true",
        "help": "use leaf penalties, a leaf minimum and subsampling",
    },
    "own_guards": {
        "action": "store_true",
        "help": "use the penalties and subsampling that suit each model's size",
    },
    "seed": _OPTIONS["seed"],
}
_RULES_OPTIONS = {
    "cooldown_days": {
        "type": int,
        "default": RolloutRules.cooldown_days,
        "help": "the quiet days after each sale",
    },
    "search_days": {
        "type": int,
        "default": RolloutRules.search_days,
        "help": "how many days to look ahead",
    },
}
_LANDING_OPTIONS = {
    "landing_dir": {"required": True, "help": "the folder in which files land"},
    "files_per_batch": {
        "type": int,
        "default": None,
        "help": "the most files in one batch",
    },
    "every": {
        "default": None,
        "help": "keep polling at this interval, such as '5 minutes'",
    },
}
_GROUPED_OPTIONS = {
    "size": _SIZE_OPTIONS,
    "rules": _RULES_OPTIONS,
    "landing": _LANDING_OPTIONS,
}


def get_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="saletide", description="Price-history analytics and sale forecasting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        parameters = inspect.signature(job).parameters
        subparser.add_argument(
            "--output",
            required="landing" in parameters,
            help="the folder for all outputs",
        )
        job_options = {}
        for key, parameter in parameters.items():
            if key in _OPTIONS:
                job_options[key] = _OPTIONS[key] | {
                    "required": parameter.default is parameter.empty
                }
            job_options |= _GROUPED_OPTIONS.get(key, {})
        for option, kwargs in job_options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its output to ``result`` in the output directory.

    Prints the first rows instead if no output directory is given, or for streaming jobs, which write their own tables.
    """
    options = vars(_build_parser().parse_args(argv))
    job = get_jobs()[options.pop("job")]
    data_dir = options.pop("input")
    output_dir = options.pop("output", None)
    parameters = inspect.signature(job).parameters
    if "size" in options:
        size = options["size"] = TREE_SIZES[options["size"]]
        seed = (
            options.get("seed", TreeSize.seed)
            if "seed" in parameters
            else options.pop("seed", TreeSize.seed)
        )
        if options.pop("own_guards", False):
            options["size"] = lambda default_size: with_default_regularisation(
                size or default_size, seed
            )
        if options.pop("regularised", False):
            options["size"] = lambda default_size: (size or default_size).regularised(
                seed
            )
    if "rules" in parameters:
        options["rules"] = RolloutRules(*[options.pop(name) for name in _RULES_OPTIONS])
    if "landing_dir" in options:
        options["landing"] = streams.Landing(
            *[options.pop(name) for name in _LANDING_OPTIONS]
        )
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("saletide").setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if output_dir and "landing" not in options:
        write_table(result, f"{output_dir}/result")
    else:
        result.show(truncate=40)
