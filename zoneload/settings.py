"""Load and save model weights and name aliases as user-editable JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from zoneload.config import STANDARD_MODEL, LoadModel
from zoneload.errors import ZoneloadError
from zoneload.functions.names import ALIASES, Aliases


@dataclass(frozen=True)
class Settings:
    """The load ``model`` and the ``aliases`` mapping title-case state and district spellings to canonical names."""

    model: LoadModel = STANDARD_MODEL
    aliases: Aliases = field(default_factory=ALIASES.copy)


def load_settings(spark: SparkSession, path: str | None) -> Settings:
    """Return the default settings merged with the JSON overrides at ``path``. Unknown settings raise an error."""
    if path is None:
        return Settings()
    document = spark.read.text(path, wholetext=True).first()
    try:
        merged = _merge_overrides(
            asdict(Settings()), json.loads(document.value if document else "")
        )
        model = merged["model"] | {
            "month_weights": tuple(map(float, merged["model"]["month_weights"]))
        }
        return Settings(LoadModel(**model), merged["aliases"])
    except (TypeError, ValueError) as error:
        raise ZoneloadError(
            f"the settings in {path} cannot be used: {error}"
        ) from error


def write_settings(spark: SparkSession, settings: Settings, path: str) -> None:
    """Write the settings as JSON to a single part file under ``path``, overwriting existing output."""
    document = json.dumps(asdict(settings), indent=2, ensure_ascii=False)
    spark.range(1, numPartitions=1).select(lit(document)).write.mode("overwrite").text(
        path
    )


def _merge_overrides(defaults: Mapping, overrides: object) -> dict:
    if not isinstance(overrides, Mapping):
        raise TypeError(f"expected names with values, not {overrides!r}")
    merged = dict(defaults)
    for name, value in overrides.items():
        if name not in defaults:
            raise ValueError(f"there is no setting {name!r}")
        if name in ALIASES:
            merged[name] = defaults[name] | value
        elif isinstance(defaults[name], Mapping):
            merged[name] = _merge_overrides(defaults[name], value)
        else:
            merged[name] = type(defaults[name])(value)
    return merged
