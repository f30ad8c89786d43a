"""The command line: ``python -m gaugeline <job> <settings.json>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from gaugeline.jobs import (
    bridge,
    export,
    fetch,
    ingest,
    lifecycle,
    messages,
    monitor,
    query,
    retention,
    rollup,
    upkeep,
)
from gaugeline.session import build_session

JOBS = {
    "bridge": (bridge.run_bridge, bridge.BridgeSettings),
    "ingest": (ingest.run_ingest, ingest.IngestSettings),
    "launch": (bridge.run_launch, bridge.LaunchSettings),
    "rollup": (rollup.run_rollup, rollup.RollupSettings),
    "fetch": (fetch.run_fetch, fetch.FetchSettings),
    "export": (export.run_export, export.ExportSettings),
    "rollup-database": (rollup.run_database_rollup, rollup.DatabaseRollupSettings),
    "rollup-upsert": (rollup.run_upsert, rollup.RollupSettings),
    "rollup-refresh": (rollup.run_refresh, rollup.RefreshSettings),
    "monitor": (monitor.run_monitor, monitor.MonitorSettings),
    "backfill": (ingest.run_backfill, ingest.BackfillSettings),
    "replay-export": (messages.run_replay_export, upkeep.TableSettings),
    "replay-merge": (ingest.run_replay_merge, ingest.ReplayMergeSettings),
    "route": (bridge.run_route, bridge.RouteSettings),
    "publish": (messages.run_publish, upkeep.RegistrySettings),
    "quarantine": (messages.run_envelope_quarantine, upkeep.TableSettings),
    "clean": (upkeep.run_clean, upkeep.SplitSettings),
    "dedupe": (upkeep.run_dedupe, upkeep.TableSettings),
    "retention": (retention.run_retention, retention.RetentionSettings),
    "cycle": (lifecycle.run_cycle, lifecycle.CycleSettings),
    "registry-merge": (upkeep.run_registry_merge, upkeep.RegistrySettings),
    "discover": (upkeep.run_discovery, upkeep.TableSettings),
    "query": (query.run_query, query.QuerySettings),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, validating its settings before starting Spark."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    run_job, settings_class = JOBS[args.pop("job")]
    try:
        settings = settings_class.from_file(args.pop("settings"))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    run_job(build_session(settings.app_name, settings.spark), settings, **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeline", description="Sensor telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (run_job, settings_class) in JOBS.items():
        description = inspect.getdoc(run_job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=settings_class.describe(),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument("settings", help="the job's JSON configuration file")
        if name == "fetch":
            job_parser.add_argument("grain", help="the grain to export, such as 'hour'")
    return parser
