"""Command-line interface. Each subcommand and its arguments are generated from a job function."""

from __future__ import annotations

import argparse
import inspect
import sys
import tempfile
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException

from linkloom.jobs import ranking, resumable, streams, tables
from linkloom.plans.scratch import allow_local_scratch
from linkloom.queries import catalog
from linkloom.session import get_or_create_session

COMMANDS: tuple[Callable, ...] = (
    ranking.rank_dump,
    ranking.build_graph,
    ranking.compute_updates,
    ranking.merge_updates,
    ranking.list_superseded,
    ranking.export_ranking,
    resumable.resume_ranking,
    ranking.rank_links,
    ranking.backfill_history,
    tables.ingest_dump,
    tables.validate_dump,
    tables.export_edges,
    tables.export_edition,
    tables.apply_edits,
    tables.number_pages,
    tables.prune_links,
    tables.index_backlinks,
    tables.index_anchors,
    tables.index_words,
    streams.follow_dump,
    streams.follow_pages,
    streams.follow_link_changes,
    streams.follow_ranking,
    streams.follow_alerts,
    streams.follow_trends,
    streams.follow_bursts,
    streams.follow_frontier,
    catalog.run_query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required job parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                help_text = f"default: {default}" if default else None
                subparser.add_argument(
                    option, type=type(default), default=default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return an exit code, which is 0 only on success."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    allow_local_scratch(tempfile.gettempdir())
    try:
        job(get_or_create_session(f"linkloom {job.__name__}"), **arguments)
    except (FileExistsError, ValueError, PySparkException) as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    return 0
