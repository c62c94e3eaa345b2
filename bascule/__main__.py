"""Command-line entry points: ``python -m bascule <job> [options]``.

    features   recompute the feature table            (every 3 hours)
    backfill   insert archive rows missing from store (on demand)
    train      train and register a model version     (every 12 hours)
    score      score the newest row, log it           (every 6 hours)
    collect    run the streaming collector            (continuously, or --timeout)

``--every SECONDS`` repeats a batch job on a fixed period.
"""

from __future__ import annotations

import argparse
import json
import logging
import time

from bascule.constants import DEFAULT_ROUNDS
from bascule.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="bascule")
    p.add_argument("--master", default=None)
    p.add_argument("--every", type=float, default=None, help="repeat the job every N seconds")
    sub = p.add_subparsers(dest="job", required=True)
    f = sub.add_parser("features")
    f.add_argument("--vessel", required=True)
    f.add_argument("--events", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--legacy", action="store_true")
    b = sub.add_parser("backfill")
    b.add_argument("--archive", required=True)
    b.add_argument("--store", required=True)
    t = sub.add_parser("train")
    t.add_argument("--features", required=True)
    t.add_argument("--registry", default=None)
    t.add_argument("--rounds", type=int, default=DEFAULT_ROUNDS)
    s = sub.add_parser("score")
    s.add_argument("--features", required=True)
    s.add_argument("--log", required=True)
    s.add_argument("--registry", default=None)
    s.add_argument("--version", type=int, default=None)
    c = sub.add_parser("collect")
    c.add_argument("--landing", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--archive", default=None)
    c.add_argument("--store", default=None)
    c.add_argument("--timeout", type=float, default=None)
    return p


def _run(spark, args) -> dict:
    from bascule.plans import jobs
    from bascule.streaming.collector import run_collector
    if args.job == "features":
        return jobs.feature_job(spark, args.vessel, args.events, args.out, legacy=args.legacy)
    if args.job == "backfill":
        return jobs.backfill_job(spark, args.archive, args.store)
    if args.job == "train":
        return jobs.train_job(spark, args.features, args.registry, rounds=args.rounds)
    if args.job == "score":
        return jobs.inference_job(spark, args.features, args.log, args.registry, version=args.version)
    sink = run_collector(spark, args.landing, args.out, timeout_s=args.timeout,
                         archive=args.archive, store=args.store)
    return {"failed_store_batches": sink.failed_batches}


def main(argv=None) -> None:
    logging.basicConfig(level=logging.INFO)
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"bascule-{args.job}", master=args.master)
    while True:
        print(json.dumps(_run(spark, args), default=str))
        if args.every is None or args.job == "collect":
            break
        time.sleep(args.every)


if __name__ == "__main__":
    main()
