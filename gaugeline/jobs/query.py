"""Job that runs a predefined query and writes its result to a table."""

import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline.settings import JobSettings, SettingsError
from gaugeline.sources.tables import Table


@dataclass(frozen=True, kw_only=True)
class QuerySettings(JobSettings):
    """Settings for running a predefined query.

    Attributes:
        query: Module and function in ``gaugeline.plans``, such as ``series.daily_trend``.
        dataset: Input directory containing one ``<table>.parquet`` per table.
        table: Path of the output table.
    """

    query: str
    dataset: str
    table: str

    def __post_init__(self) -> None:
        _resolve_query(self.query)


def run_query(spark: SparkSession, settings: QuerySettings) -> DataFrame:
    """Run a predefined query on a dataset and overwrite the output table with the result."""
    result = _resolve_query(settings.query)(spark, settings.dataset)
    return settings.previewed(Table.replaced_with(result, settings.table).read())


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"gaugeline.plans.{name}")
    except (AttributeError, ImportError, ValueError) as error:
        raise SettingsError(f"there is no query {name!r} in gaugeline.plans") from error
