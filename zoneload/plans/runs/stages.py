"""Run the full pipeline as stages that communicate only through their persisted outputs.

Each stage writes a start and a completion marker to its journal, the latter with a fingerprint of its inputs.
A stage is up to date if its latest entry is a completion marker with the current fingerprint. A restart therefore
skips completed stages, reruns those that were interrupted or whose inputs changed, and never reads partial output.

Records may come from bulk deliveries, from uploads or from both; a source that does not exist at all is skipped.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from zoneload.errors import StageNotReadyError, ZoneloadError
from zoneload.plans.directory.master import read_directory, write_master
from zoneload.plans.feeds.records import read_cleaned_rows, write_cleaned_rows
from zoneload.plans.maps.markers import publish_map_layers, read_boundary
from zoneload.plans.reports.priority import (
    load_exports,
    require_matches,
    with_membership_flag,
)
from zoneload.plans.reports.summaries import publish_reports
from zoneload.plans.scoring.scores import store_scores
from zoneload.plans.uploads.cleaning import (
    clean_uploads,
    to_labelled_records,
    parse_cleaned_files,
    read_cleaned_files,
    report_unscored,
    extract_scorable_rows,
)
from zoneload.plans.uploads.files import read_uploads
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.settings import load_settings
from zoneload.sources.csv_files import read_files
from zoneload.sources.exports import write_parquet
from zoneload.sources.folders import Folder, Journal
from zoneload.sources.tables import FEED_TABLES, read_feed_rows, table_path

log = logging.getLogger(__name__)

_FINISHED_PREFIX = "finished_"
_NO_INPUT_MARKER = _FINISHED_PREFIX + "without_input"


@dataclass(frozen=True)
class RunContext:
    """Input and output paths of a run. ``raw_dir``, ``directory_csv`` and ``geojson`` each override an input table."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    raw_dir: str | None = None
    directory_csv: str | None = None
    geojson: str | None = None
    settings: str | None = None

    def complete(self) -> None:
        """Run every stage that is not up to date. Independent stages run concurrently."""
        done: set[str] = set()
        while ready := [
            name
            for name, stage in STAGES.items()
            if name not in done and done.issuperset(stage.after)
        ]:
            run_concurrently(
                self.spark,
                *(partial(self.run_stage, name, redo=False) for name in ready),
            )
            done.update(ready)

    def run_stage(self, name: str, redo: bool = True) -> None:
        """Run one stage on the persisted output of its upstream stages, which must have finished."""
        stage, journal = STAGES[name], self._journal(name)
        paths = self._input_paths(stage.tables)
        if stage.is_optional and not any(
            Folder(self.spark, path).exists() for path in paths
        ):
            log.warning(
                "stage %s is left out, since there is no %s", name, " or ".join(paths)
            )
            journal.append(_NO_INPUT_MARKER)
            return
        input_state = [self._finish_note(upstream) for upstream in stage.after] + [
            self._describe_files(paths)
        ]
        if stage.setting:
            input_state.append(
                repr(getattr(load_settings(self.spark, self.settings), stage.setting))
            )
        completion_marker = (
            _FINISHED_PREFIX
            + hashlib.sha256(" ".join(input_state).encode()).hexdigest()[:16]
        )
        if not redo and journal.notes()[-1:] == [completion_marker]:
            log.info("stage %s is up to date", name)
            return
        journal.append("started")
        stage.action(self)
        journal.append(completion_marker)
        log.info("stage %s has finished", name)

    def overview(self) -> DataFrame:
        """Return the finished run's matched pincodes, flagging those on the priority list and those on the map."""
        for name in ("map", "reports"):
            self._finish_note(name)
        markers = self.spark.read.schema("pincode string").parquet(
            f"{self.out_dir}/map_markers"
        )
        return with_membership_flag(
            self.spark.read.parquet(f"{self.out_dir}/matched_pincodes"),
            markers,
            "on_map",
        )

    def had_input(self, name: str) -> bool:
        """Return whether a finished stage had any input and therefore produced output."""
        return self._finish_note(name) != _NO_INPUT_MARKER

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.out_dir}/_stages/{name}")

    def _finish_note(self, name: str) -> str:
        entries = self._journal(name).notes()
        if not entries or not entries[-1].startswith(_FINISHED_PREFIX):
            raise StageNotReadyError(f"stage {name} has not finished in {self.out_dir}")
        return entries[-1]

    def _input_paths(self, tables: tuple[str, ...]) -> list[str]:
        overrides = {
            "feed_files": self.raw_dir,
            "postal_directory": self.directory_csv,
            "boundary_features": self.geojson,
        }
        for table in tables:
            if (
                overrides.get(table)
                and not Folder(self.spark, overrides[table]).exists()
            ):
                raise FileNotFoundError(overrides[table])
        return [
            overrides.get(table) or table_path(self.data_dir, table) for table in tables
        ]

    def _describe_files(self, paths: list[str]) -> str:
        """Hash the paths, sizes and modification times of the input files without opening them."""
        if not paths:
            return ""
        files = read_files(self.spark, paths, recursiveFileLookup="true")
        return str(
            files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
                0
            ]
        )


def _clean_deliveries(run: RunContext) -> None:
    aliases = load_settings(run.spark, run.settings).aliases
    write_cleaned_rows(read_feed_rows(run.spark, run.data_dir), run.out_dir, aliases)


def _clean_uploads(run: RunContext) -> None:
    aliases = load_settings(run.spark, run.settings).aliases
    clean_uploads(
        read_uploads(run.spark, run.data_dir, run.raw_dir),
        run.out_dir,
        keep_others=False,
        aliases=aliases,
    )


def _build_master(run: RunContext) -> None:
    write_master(
        read_directory(run.spark, run.data_dir, run.directory_csv), run.out_dir
    )


def _compute_scores(run: RunContext) -> None:
    sources, report_actions = [], []
    if run.had_input("deliveries"):
        sources.append(read_cleaned_rows(run.spark, run.out_dir))
    if run.had_input("uploads"):
        parts = parse_cleaned_files(
            read_cleaned_files(run.spark, f"{run.out_dir}/cleaned_files")
        )
        sources.append(extract_scorable_rows(parts))
        report_actions.append(partial(report_unscored, parts, run.out_dir))
    if not sources:
        raise ZoneloadError(
            f"there are neither feed tables nor uploads in {run.data_dir}"
        )
    model = load_settings(run.spark, run.settings).model
    records = to_labelled_records(reduce(DataFrame.unionByName, sources), model)
    run_concurrently(
        run.spark, partial(store_scores, records, run.out_dir, model), *report_actions
    )


def _load_run_exports(
    run: RunContext, with_positions: bool
) -> tuple[DataFrame, DataFrame]:
    return load_exports(
        run.spark, f"{run.out_dir}/scores", f"{run.out_dir}/geo_master", with_positions
    )


def _publish_map(run: RunContext) -> None:
    exports, boundary = run_concurrently(
        run.spark,
        partial(_load_run_exports, run, with_positions=True),
        partial(read_boundary, run.spark, run.data_dir, run.geojson),
    )
    publish_map_layers(*exports, boundary, run.out_dir)


def _publish_reports(run: RunContext) -> None:
    matched = require_matches(*_load_run_exports(run, with_positions=False))
    scores = matched.select(
        "pincode",
        "district",
        "state",
        "EMA_i",
        "z_score",
        "severity",
        "Criticality_Index",
    )
    priority_list = publish_reports(matched, run.out_dir)
    write_parquet(
        with_membership_flag(scores, priority_list, "in_priority_list"),
        f"{run.out_dir}/matched_pincodes",
    )


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with its input ``tables``, the ``setting`` it reads and its upstream stages (``after``)."""

    action: Callable[[RunContext], None]
    tables: tuple[str, ...] = ()
    after: tuple[str, ...] = ()
    is_optional: bool = False
    setting: str | None = None


STAGES = {
    "deliveries": Stage(
        _clean_deliveries,
        tables=tuple(FEED_TABLES),
        is_optional=True,
        setting="aliases",
    ),
    "uploads": Stage(
        _clean_uploads, tables=("feed_files",), is_optional=True, setting="aliases"
    ),
    "master": Stage(_build_master, tables=("postal_directory",)),
    "scores": Stage(_compute_scores, after=("deliveries", "uploads"), setting="model"),
    "map": Stage(
        _publish_map, tables=("boundary_features",), after=("scores", "master")
    ),
    "reports": Stage(_publish_reports, after=("scores", "master")),
}


def full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    directory_csv: str | None = None,
    geojson: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Score deliveries and uploads together and publish the map layers and all reports, resuming an earlier run."""
    run = RunContext(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir),
        raw_dir,
        directory_csv,
        geojson,
        settings,
    )
    run.complete()
    return run.overview()


def run_stage(
    spark: SparkSession,
    stage: str,
    data_dir: str,
    out_dir: str,
    raw_dir: str | None = None,
    directory_csv: str | None = None,
    geojson: str | None = None,
    settings: str | None = None,
) -> None:
    """Run a single pipeline stage on the persisted output of its upstream stages."""
    RunContext(
        spark, data_dir, out_dir, raw_dir, directory_csv, geojson, settings
    ).run_stage(stage)
