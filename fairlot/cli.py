"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from fairlot.plans import (
    assess,
    curate,
    exchange,
    ingest,
    offer_report,
    opportunities,
    progress,
    rates,
    release,
    score,
    tables,
    tracking,
    train,
    tune,
)
from fairlot.queries.catalog import run_query
from fairlot.session import build_session
from fairlot.streaming import ads, crawls, valuations

log = logging.getLogger(__name__)

COMMANDS = {
    "plan-segments": progress.save_segments,
    "save-crawl-progress": progress.save_crawl_progress,
    "save-sessions": progress.save_sessions,
    "plan-restart": progress.plan_restart,
    "ingest": ingest.ingest_pages,
    "rescan": ingest.rescan_pages,
    "audit-pages": ingest.audit_pages,
    "load-rate-files": rates.load_rate_files,
    "import-rates": rates.import_rate_series,
    "check-rates": rates.check_rate_coverage,
    "curate": curate.curate_ads,
    "curate-csv": curate.curate_csv,
    "reprice": curate.reprice,
    "features": curate.build_matrix,
    "refresh": curate.refresh,
    "split": curate.prepare_splits,
    "train": train.train_boosted,
    "train-linear": train.train_linear,
    "compare-targets": train.compare_targets,
    "tune": tune.tune_boosted,
    "search": tune.resume_search,
    "evaluate": assess.evaluate_boosted,
    "explain-training": assess.explain_boosted,
    "export": train.export_bundle,
    "import-folder": exchange.import_bundle,
    "export-folder": exchange.export_bundle_folder,
    "value-with-folder": exchange.value_with_folder,
    "save-linear-chain": exchange.save_linear_chain,
    "save-champion-chain": exchange.save_champion_chain,
    "value-with-chain": exchange.value_with_chain,
    "compare-runs": tracking.compare_runs,
    "register": tracking.register_models,
    "log-batches": tracking.log_batch_evaluations,
    "publish": release.publish_bundles,
    "tune-and-release": release.tune_and_release,
    "retrain": release.retrain_and_value,
    "score": score.score_ads,
    "rank": score.rank_offers,
    "report-offers": offer_report.report_offers,
    "explain": score.explain_ads,
    "value-requests": score.value_requests,
    "reject-requests": score.reject_requests,
    "find-opportunities": opportunities.find_opportunities,
    "pages-to-opportunities": opportunities.pages_to_opportunities,
    "upsert": opportunities.upsert_valued_ads,
    "rescore": opportunities.rescore_store,
    "explain-good-buys": opportunities.explain_new_good_buys,
    "list": opportunities.list_opportunities,
    "list-after": opportunities.list_opportunities_after,
    "get": opportunities.get_opportunity,
    "expose-store": opportunities.expose_store,
    "sql": opportunities.query_store,
    "stream-ingest": ads.stream_ingest,
    "stream-curate": ads.stream_curate,
    "stream-quality": ads.stream_quality,
    "stream-opportunities": valuations.stream_opportunities,
    "stream-upserts": valuations.stream_upserts,
    "stream-requests": valuations.stream_requests,
    "stream-rankings": valuations.stream_rankings,
    "stream-progress": crawls.stream_progress,
    "stream-drift": crawls.stream_drift,
    "export-csv": tables.export_table,
    "compact": tables.compact_table,
    "query": run_query,
}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each parameter of ``target``, expanding dataclass parameters into one option per field."""
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(param_type) is Sequence:
            option_kwargs = {"nargs": "+"}
        elif typing.get_origin(param_type) is Mapping:
            option_kwargs = {"type": json.loads, "metavar": "JSON"}
        else:
            option_kwargs = {
                "type": datetime.fromisoformat if param_type is datetime else param_type
            }
        if parameter.default is parameter.empty:
            option_kwargs["required"] = True
        else:
            option_kwargs |= {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option_kwargs)


def _options_to_kwargs(target: Callable, options: argparse.Namespace) -> dict:
    """Convert parsed options to keyword arguments for ``target``."""

    def resolve_value(parameter: inspect.Parameter):
        param_type = parameter.annotation
        return (
            param_type(**_options_to_kwargs(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else getattr(options, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="fairlot", description="Value property ads and find good buys, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print; default: 20",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fairlot").setLevel(logging.INFO)
    job = COMMANDS[options.command]
    try:
        result = job(
            build_session(f"fairlot {options.command}"),
            **_options_to_kwargs(job, options),
        )
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    if options.show:
        result.show(options.show)
    return 0
