"""Command line: run one tillflow job over a warehouse folder.

    python -m tillflow question cash_drains /data/pos --show 20
    python -m tillflow question executive_snapshot /data/pos --out /data/answers/snapshot
    python -m tillflow ingest feeds /data/pos /data/providers
    python -m tillflow nightly /data/pos --target /data/nightly
    python -m tillflow stream snapshot_stream /data/pos /data/streams/snapshot

``question`` runs any job of :mod:`tillflow.plans` or :mod:`tillflow.streaming.jobs`
by name and shows or writes its result.  ``ingest`` turns uploaded files or saved
provider pages into tables of their own, and ``nightly`` merges every source and
answers all cash questions.  Both add a version to their target folder (see
:mod:`tillflow.sources.versions`), which ``question`` can then read.  ``stream``
takes in what has landed since its last run with the same state folder.  On a
cluster, submit this file with ``spark-submit`` and ship the package with
``--py-files``.
"""

from __future__ import annotations

import argparse
import sys

from tillflow.plans import all_sources, feeds, nightly, questions, uploads
from tillflow.session import build_session
from tillflow.sources.tables import read_table, table_path
from tillflow.sources.versions import current_folder, new_version
from tillflow.streaming import jobs as streams

JOB_MODULES = (questions, uploads, feeds, nightly, all_sources, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("question", help="run one job and show or write its answer")
    q.add_argument("name")
    q.add_argument("root")
    q.add_argument("--show", type=int, default=0, help="rows to print")
    q.add_argument("--out", help="write the answer here as Parquet, overwriting")
    n = sub.add_parser("nightly", help="answer every cash question for every merchant")
    n.add_argument("root")
    n.add_argument("--target", help="merge uploads, feeds and till tables, and keep tables and answers here")
    i = sub.add_parser("ingest", help="load uploads or provider feeds into a folder for questions")
    i.add_argument("what", choices=["uploads", "feeds"])
    i.add_argument("root")
    i.add_argument("target", help="a folder for this command alone; a later run replaces its tables")
    s = sub.add_parser("stream", help="process what has landed since the last run")
    s.add_argument("name", choices=[name for name in vars(streams) if name.endswith("_stream")])
    s.add_argument("root")
    s.add_argument("state", help="folder of the stream's checkpoint and results; use it again to go on")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "ingest":
        with new_version(spark, args.target) as folder:
            if args.what == "feeds":
                feeds.ingest_feeds(spark, args.root, folder)
            else:
                read_table(spark, args.root, "merchants").write.parquet(table_path(folder, "merchants"))
                uploads.ingest_uploads(read_table(spark, args.root, "csv_uploads"), folder)
        return 0
    if args.command == "stream":
        getattr(streams, args.name)(spark, args.root, args.state).show(20, truncate=False)
        return 0
    root = current_folder(spark, args.root)
    if args.command == "nightly":
        answer = (all_sources.run_all_sources(spark, root, args.target) if args.target
                  else nightly.merchant_overview(spark, root))
        answer.show(20, truncate=False)
        return 0
    df = find_job(args.name)(spark, root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
