"""Command line: run the main jobs against a folder of tables.

    python -m stratus prepare TABLES [--seed 42]
    python -m stratus train TABLES --method random-forest|softmax-classification|mlp [--seed 42]
    python -m stratus ingest TABLES
    python -m stratus exports TABLES
    python -m stratus consolidate FOLDER
    python -m stratus evaluate TRAINING.csv TESTING.csv --method ... [--seed 42]

Results are written below the session's ``spark.checkpoint.dir``; the
command prints the reports (class balance, split sizes, metrics, rejects).
"""

from __future__ import annotations

import argparse
import sys

from stratus.operators.training import METHODS


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m stratus", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    prep = sub.add_parser("prepare", help="build, balance and split the observation dataset")
    prep.add_argument("tables")
    prep.add_argument("--seed", type=int, default=42)
    prep.add_argument("--station", action="append", help="measure column of a station to use (repeatable; default: all)")
    train = sub.add_parser("train", help="tune a classifier by cross-validation and evaluate it")
    train.add_argument("tables")
    train.add_argument("--method", choices=METHODS, required=True)
    train.add_argument("--seed", type=int, default=42)
    ingest = sub.add_parser("ingest", help="validate, de-duplicate and merge the station report feed")
    ingest.add_argument("tables")
    exports = sub.add_parser("exports", help="consolidate the exported CSV files")
    exports.add_argument("tables")
    consolidate = sub.add_parser("consolidate", help="consolidate a folder of exported CSV files")
    consolidate.add_argument("folder")
    evaluate = sub.add_parser("evaluate", help="train and test a classifier on supplied CSV files")
    evaluate.add_argument("training")
    evaluate.add_argument("testing")
    evaluate.add_argument("--method", choices=METHODS, required=True)
    evaluate.add_argument("--seed", type=int, default=42)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from stratus.session import build_session
    spark = build_session()
    if args.command == "prepare":
        from stratus.plans.preparation import prepare
        data = prepare(spark, args.tables, args.seed, stations=args.station)
        data.class_summary.show()
        data.sizes.show()
        print(f"written below {data.out_dir}")
    elif args.command == "train":
        from stratus.plans.models import train_and_evaluate
        train_and_evaluate(spark, args.tables, args.method, args.seed).show(truncate=False)
    elif args.command == "ingest":
        from stratus.plans.reports import ingest, upsert_observations
        result = ingest(spark, args.tables)
        print(f"clean reports: {result.clean.count()}, quarantined: {result.quarantined.count()}")
        print(f"current observations: {upsert_observations(spark, args.tables).count()}")
    elif args.command == "evaluate":
        from stratus.plans.supplied_files import train_and_evaluate
        run = train_and_evaluate(spark, args.training, args.testing, args.method, args.seed)
        run.report.show(truncate=False)
        print(f"model saved to {run.model_dir}")
    elif args.command in ("exports", "consolidate"):
        from stratus.plans.exports import consolidate, consolidate_folder
        result = consolidate(spark, args.tables) if args.command == "exports" else consolidate_folder(spark, args.folder)
        print(f"records: {result.table.count()}, written below {result.path}")
        result.rejected.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
