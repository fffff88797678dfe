"""Command-line interface: ``minutebars <job> <data_dir> [options]``.

Each job is a subcommand, and its optional parameters are exposed as options of the same name.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import warnings
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from minutebars.market import SCHEDULE, PollSchedule
from minutebars.plans import (
    audits,
    estimates,
    learning,
    listings,
    live,
    loading,
    markets,
    prices,
    publishing,
    upkeep,
)
from minutebars.session import build_session
from minutebars.sources.topics import open_topic
from minutebars.sources.warehouse import open_store
from minutebars.streaming.loader import SinksSkipped
from minutebars.streaming.runner import StreamFailure

log = logging.getLogger(__name__)

_JOB_MODULES = (
    listings,
    publishing,
    loading,
    upkeep,
    audits,
    prices,
    markets,
    live,
    estimates,
    learning,
)
_STORE_HELP = "a folder, or a JSON file with a connector's format and options"
_OPTIONS = {
    "out_dir": {
        "help": "folder for tables and checkpoints; give it again to rerun or resume"
    },
    "topic": {
        "type": open_topic,
        "help": "[records:]folder[?batch_bytes=N] or kafka://host/name",
    },
    "keyed_store": {"type": open_store, "help": _STORE_HELP},
    "append_store": {"type": open_store, "help": _STORE_HELP},
    "every": {
        "help": 'keep running, with a batch every "1 minute" or so, instead of catching up'
    },
    "batch_bytes": {"type": int, "help": "most input per micro-batch"},
    "namespace": {"help": "the warehouse's database in the catalog"},
    "table_class": {"help": "class of the company table on listing pages"},
    "suffix": {"help": "what is added to a ticker to make a symbol"},
    "zone": {"help": "time zone of the exchange"},
    "first_poll": {
        "type": time.fromisoformat,
        "help": "first minute in which polls publish",
    },
    "last_poll": {
        "type": time.fromisoformat,
        "help": "last minute in which polls publish",
    },
    "lag_minutes": {"type": int, "help": "age of the minute that a poll publishes"},
    "weekdays_only": {"action": "store_true", "help": "close the gate on weekends"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "instant, with offset, to look back from",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "instant, with offset, of the first poll",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day to score rather than learn from",
    },
    "days": {"type": int, "help": "number of local dates to look back over"},
    "interval": {"help": "bar interval, such as 1m, 1h, 1d, 1wk or 1mo"},
    "intervals": {
        "nargs": "+",
        "help": "bar intervals, such as 1m, 1h, 1d, 1wk or 1mo",
    },
    "lags": {"nargs": "+", "type": int, "help": "candidate lags, in minutes"},
    "keep_from": {
        "type": datetime.fromisoformat,
        "help": "wall clock before which bars expire",
    },
    "min_score": {"type": float, "help": "least score of a bar that is listed"},
    "channel_bars": {
        "type": int,
        "help": "number of earlier highs that a close has to exceed",
    },
    "trail": {
        "type": float,
        "help": "fraction of its peak below which a position is sold",
    },
    "columns": {"nargs": "+", "help": "tickers to export"},
    "limit": {
        "type": float,
        "help": "move, as a fraction of the last close, that raises an alert",
    },
    "tolerance_minutes": {
        "type": int,
        "help": "how far from its poll a message may be sent",
    },
    "quiet_minutes": {"type": int, "help": "longest pause within a burst of trades"},
    "memory": {"help": "how far behind the newest timestamp older ones are remembered"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's parameter defaults, with ``schedule`` flattened into its fields."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if "schedule" in defaults:
        defaults |= asdict(defaults.pop("schedule"))
    return defaults


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="minutebars", description="Run one of the jobs below."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the landed tables")
        for option, default in _get_job_defaults(job).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, default=default, **_OPTIONS[option])
        subparser.add_argument(
            "--save", help="write the result to this new folder; else show it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv``.

    The exit code is 1 if a stream failed and 3 if any sinks were skipped.
    """
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    if "first_poll" in options:
        try:
            options["schedule"] = PollSchedule(*map(options.pop, asdict(SCHEDULE)))
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("minutebars").setLevel(logging.INFO)
    try:
        with warnings.catch_warnings(
            record=True, action="always", category=SinksSkipped
        ) as caught:
            result_df = discover_jobs()[name](
                build_session(f"minutebars {name}"), **options
            )
    except StreamFailure as error:
        log.error("%s %s", name, error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
    return 3 if any(warning.category is SinksSkipped for warning in caught) else 0
