"""Command-line interface: ``python -m zoneload <job> <data folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from zoneload.catalog import JOBS
from zoneload.config import Period
from zoneload.errors import ZoneloadError
from zoneload.plans.incremental.deliveries import import_deliveries
from zoneload.plans.runs.stages import STAGES, run_stage
from zoneload.session import build_session

log = logging.getLogger(__name__)

_COMMANDS_WITHOUT_RESULT = (run_stage, import_deliveries)
_COMMANDS = JOBS | {command.__name__: command for command in _COMMANDS_WITHOUT_RESULT}


def _period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


def _zooms(text: str) -> range:
    min_zoom, max_zoom = map(int, text.split(".."))
    return range(min_zoom, max_zoom + 1)


# argparse options for each supported command parameter.
_PARAMETERS = {
    "data_dir": {"help": "folder with the input tables"},
    "out_dir": {
        "help": "folder for what the job stores; give the same one again to resume"
    },
    "raw_dir": {"help": "folder with one subfolder of CSV files per feed"},
    "directory_csv": {
        "help": "CSV file to read in place of the postal_directory table"
    },
    "geojson": {"help": "GeoJSON file to read in place of the boundary_features table"},
    "cleaned_dir": {"help": "folder of already cleaned CSV files to score as they are"},
    "scores_json": {
        "help": "stored scores to publish, as a JSON array or JSON lines, in place of scoring the feeds"
    },
    "master_csv": {
        "help": "stored geo master to publish under, in place of building one"
    },
    "old_master_csv": {"help": "stored geo master to compare with"},
    "settings": {
        "help": "JSON file with weights and name replacements that differ from the standard ones"
    },
    "fixes_csv": {"help": "CSV file with the columns district and suggestion"},
    "zooms": {"type": _zooms, "help": "zoom levels, as in 4..10"},
    "period": {
        "type": _period,
        "help": "reporting period, as in 2024-01-01..2025-12-31",
    },
    "batches": {
        "type": int,
        "help": "number of batches in which waiting input is applied",
    },
    "stage": {"choices": list(STAGES), "help": "the stage to run"},
}


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        name = (
            parameter.name
            if parameter.default is parameter.empty
            else f"--{parameter.name.replace('_', '-')}"
        )
        parser.add_argument(
            name, default=argparse.SUPPRESS, **_PARAMETERS[parameter.name]
        )


def _build_parser(
    commands: Mapping[str, Callable], description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("zoneload", description=description)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in commands.items():
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _add_parameters(subparser, command)
        if command not in _COMMANDS_WITHOUT_RESULT:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the result as Parquet instead of showing it",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable] = _COMMANDS,
    description: str = "Find pincodes with unusually high service demand.",
) -> int:
    """Run a command and return its exit status."""
    options = vars(_build_parser(commands, description).parse_args(argv))
    command = commands[options.pop("command")]
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zoneload").setLevel(logging.INFO)
    try:
        result_df = command(build_session(), **options)
    except ZoneloadError as error:
        log.error("%s", error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None:
        result_df.show(truncate=40)
    return 0
