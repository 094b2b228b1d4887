"""Profile, prepare, rank, evaluate and export loan offers on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import shlex
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from shortlist.operators.incremental import (
    FeatureTable,
    upsert_scores,
    upsert_snapshots,
)
from shortlist.plans.applicants import write_applicant_report
from shortlist.plans.catalog import discover_plans
from shortlist.plans.exploration import write_offer_report
from shortlist.plans.ranking_job import RankingJob
from shortlist.ranker.model import RankerModel
from shortlist.ranker.settings import PRESETS, BoostingSettings, preset
from shortlist.schema import APPLICANT_FEATURES, SUBMISSION_SCORES, TRAIN_OFFERS
from shortlist.session import build_session
from shortlist.sources.tables import FORMATS, Inputs, Source, write_tables
from shortlist.streaming.landing import LandingZone
from shortlist.streaming.offers import (
    ApplicationStatistics,
    OfferIngestion,
    OfferScoring,
)
from shortlist.streaming.scores import DailyNdcg, TopOffers

_REPORTS = {"offers": write_offer_report, "applicants": write_applicant_report}

# Maps each streaming job name to its class and the landing zones it reads.
_STREAMS = {
    "ingest": (OfferIngestion, ["offers"]),
    "application-stats": (ApplicationStatistics, ["offers"]),
    "score": (OfferScoring, ["offers"]),
    "top-offers": (TopOffers, ["scores"]),
    "daily-ndcg": (DailyNdcg, ["offers", "scores"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` or on the command line."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name:31}{_docstring_summary(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    args.action(build_session(args.master), args)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one plan on a folder of tables, and show or write its result."""
    plan = discover_plans()[args.plan]
    options = dict(args.set)
    if args.out and "out_dir" in inspect.signature(plan).parameters:
        options["out_dir"] = args.out
    result = plan(spark, args.data, **options)
    if args.out:
        (result,) = write_tables(args.out, result=result)
    result.show(truncate=40)


def _run_ranking(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train rankers, or load saved ones, and export scores for the test offers."""
    RankingJob(
        Inputs(args.train_offers, args.test_offers, args.applicants),
        args.out,
        args.models,
        args.weights,
        train=args.train,
        submit=args.submit,
        save=args.save,
        model_store=args.model_store,
        export_dir=args.export_dir,
        presets=_apply_preset_overrides(args.set),
        label=args.label,
        ignored=args.ignore,
        holdout_share=args.holdout_share,
        seed=args.seed,
        bins=args.bins,
        declared_encodings=args.declared_encodings,
        single_file=args.single_file,
    ).run(spark)


def _write_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the exploration report on a table of offers or applicants."""
    _REPORTS[args.kind](spark, args.table, args.out).show(100, truncate=40)


def _merge_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivered batch into a stored table; idempotent per batch name."""
    if args.kind == "scores":
        upsert_scores(
            args.table, args.name, args.delivery.read(spark, SUBMISSION_SCORES)
        )
    elif args.kind == "snapshots":
        upsert_snapshots(
            args.table, args.name, args.delivery.read(spark, APPLICANT_FEATURES)
        )
    else:
        FeatureTable(spark, args.table).merge(
            args.name, args.delivery.read(spark, TRAIN_OFFERS)
        )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update stored tables as Parquet files arrive."""
    job_cls, zone_names = _STREAMS[args.job]
    inputs = {
        name: LandingZone(getattr(args, name), args.files_per_batch)
        for name in zone_names
    }
    if job_cls is OfferScoring:
        inputs["model"] = RankerModel.load(spark, args.model_store, args.model)
    job_cls(spark, out_dir=args.out, **inputs).start(args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shortlist", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    parser.add_argument("--quiet", action="store_true", help="log only warnings")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans that 'run' accepts.")

    def add_command(name: str, action: Any) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        return subparser

    setting_kwargs = dict(
        type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    source_kwargs = dict(type=_parse_source, metavar="[FORMAT:]PATH")

    run = add_command("run", _run_plan)
    run.add_argument("plan", choices=discover_plans(), metavar="PLAN")
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--out", help="folder for the plan's outputs and its 'result'")
    run.add_argument("--set", help="an option of the plan", **setting_kwargs)

    rank = add_command("rank", _run_ranking)
    for name in ("--train-offers", "--test-offers", "--applicants"):
        rank.add_argument(name, **source_kwargs)
    rank.add_argument("--out", required=True)
    rank.add_argument("--models", nargs="+", default=list(RankingJob.models))
    rank.add_argument(
        "--weights", nargs="+", type=float, help="one per model, or one fewer"
    )
    for flag in ("--train", "--submit", "--save"):
        rank.add_argument(flag, action=argparse.BooleanOptionalAction, default=True)
    rank.add_argument(
        "--model-store", help="folder of models, or a .parquet table of trees"
    )
    rank.add_argument(
        "--export-dir", help="folder for the scores, if not <out>/exports"
    )
    rank.add_argument(
        "--set", help="such as rounds=50, or leafwise.rounds=50", **setting_kwargs
    )
    rank.add_argument(
        "--label", default=RankingJob.label, help="the column that marks a deal"
    )
    rank.add_argument(
        "--ignore", nargs="+", default=[], help="columns to keep out of the models"
    )
    rank.add_argument("--holdout-share", type=float, default=RankingJob.holdout_share)
    rank.add_argument(
        "--seed", type=int, default=RankingJob.seed, help="of the holdout"
    )
    rank.add_argument("--bins", type=int, default=RankingJob.bins)
    rank.add_argument("--declared-encodings", action="store_true")
    rank.add_argument(
        "--single-file", action="store_true", help="export one file, not a folder"
    )

    report = add_command("report", _write_report)
    report.add_argument("kind", choices=_REPORTS)
    report.add_argument("table", **source_kwargs)
    report.add_argument("--out", required=True)

    merge = add_command("merge", _merge_batch)
    merge.add_argument("kind", choices=["scores", "snapshots", "features"])
    merge.add_argument("delivery", **source_kwargs)
    merge.add_argument("--name", required=True, help="the delivery's name")
    merge.add_argument("--table", required=True, help="folder of the stored table")

    jobs = add_command("stream", _run_stream).add_subparsers(dest="job", required=True)
    for name, (job_cls, zone_names) in _STREAMS.items():
        stream = jobs.add_parser(name, help=_docstring_summary(job_cls))
        for zone_name in zone_names:
            stream.add_argument(f"--{zone_name}", required=True, help="landing folder")
        if job_cls is OfferScoring:
            stream.add_argument("--model-store", required=True)
            stream.add_argument("--model", default="leafwise")
        stream.add_argument("--out", required=True)
        stream.add_argument(
            "--every", help="such as '1 minute'; by default catch up and end"
        )
        stream.add_argument(
            "--files-per-batch", type=int, default=LandingZone.files_per_batch
        )
    return parser


def _apply_preset_overrides(
    overrides: Sequence[tuple[str, Any]],
) -> dict[str, BoostingSettings]:
    """Apply overrides to the presets in order; keys without a model prefix apply to all models."""
    presets = dict(PRESETS)
    for key, value in overrides:
        model, _, setting = key.rpartition(".")
        for name in [model] if model else presets:
            presets[name] = replace(preset(name, presets), **{setting: value})
    return presets


def _parse_source(text: str) -> Source:
    prefix, _, path = text.partition(":")
    if prefix in FORMATS:
        return Source(path, prefix)
    return Source(text, "csv" if text.endswith(".csv") else "parquet")


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _docstring_summary(obj: Any) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "'")
