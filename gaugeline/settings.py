"""Typed job settings, read from one JSON file per job."""

import inspect
import json
from dataclasses import MISSING, dataclass, field, fields, is_dataclass
from datetime import UTC, datetime
from pathlib import Path
from types import UnionType
from typing import Any, Self, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame


class SettingsError(ValueError):
    """Raised when a configuration file is unreadable or invalid for the job."""


@dataclass(frozen=True, kw_only=True)
class JobSettings:
    """Settings common to all jobs.

    Attributes:
        app_name: The name of the Spark application.
        spark: Extra Spark settings, such as ``spark.jars`` for a database connector.
        verbose: Whether to print an untruncated preview of what was written.
    """

    app_name: str = "gaugeline"
    spark: dict[str, str] = field(default_factory=dict)
    verbose: bool = False

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load settings from a JSON file, rejecting unknown, missing and mistyped entries.

        A nested object can be given inline or as the relative path of another JSON file.
        Timestamps use ISO 8601 and default to UTC if they have no offset.
        """
        return _read_settings(cls, Path(path))

    @classmethod
    def describe(cls) -> str:
        """Return the combined docstrings of this class, its bases and its nested settings."""
        field_types = [
            option for hint in get_type_hints(cls).values() for option in _options(hint)
        ]
        settings_classes = dict.fromkeys(
            filter(is_dataclass, [*cls.__mro__, *field_types])
        )
        return "\n\n".join(map(inspect.getdoc, settings_classes))

    def previewed(self, df: DataFrame) -> DataFrame:
        """Print the first rows untruncated if ``verbose`` is set, and return ``df`` unchanged."""
        if self.verbose:
            df.show(truncate=False)
        return df


def _read_settings(settings_cls: type, path: Path) -> Any:
    try:
        config = json.loads(path.read_text(encoding="utf-8"))
    except (OSError, json.JSONDecodeError) as error:
        raise SettingsError(f"{path}: {error}") from error
    return _build_settings(settings_cls, config, path)


def _build_settings(settings_cls: type, config: Any, path: Path) -> Any:
    if not isinstance(config, dict):
        raise SettingsError(f"{path}: expected an object for {settings_cls.__name__}")
    hints = get_type_hints(settings_cls)
    required = {
        setting.name
        for setting in fields(settings_cls)
        if setting.default is MISSING and setting.default_factory is MISSING
    }
    if unknown := config.keys() - hints.keys():
        raise SettingsError(f"{path}: unknown settings {sorted(unknown)}")
    if missing := required - config.keys():
        raise SettingsError(f"{path}: missing settings {sorted(missing)}")
    return settings_cls(
        **{
            name: _validate_setting(name, hints[name], value, path)
            for name, value in config.items()
        }
    )


def _options(hint: Any) -> tuple[Any, ...]:
    return get_args(hint) if isinstance(hint, UnionType) else (hint,)


def _validate_setting(name: str, hint: Any, value: Any, path: Path) -> Any:
    for option in _options(hint):
        if is_dataclass(option) and isinstance(value, str):
            return _read_settings(option, path.parent / value)
        if is_dataclass(option) and value is not None:
            return _build_settings(option, value, path)
        if option is datetime and isinstance(value, str):
            timestamp = datetime.fromisoformat(value)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        if type(value) is (get_origin(option) or option) or (option, type(value)) == (
            float,
            int,
        ):
            return value
    raise SettingsError(f"{path}: {name} cannot be of type {type(value).__name__}")
