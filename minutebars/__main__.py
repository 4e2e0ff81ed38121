"""Command line: run the batch job or a bar stream.

    python -m minutebars batch --input /data/minute_bars.parquet --output /data/published
    python -m minutebars stream --landing /landing/bars --state /state/bars \\
        --checkpoint /checkpoints/bars --view daily_avg --view moving_avg_close
"""

from __future__ import annotations

import argparse

from minutebars.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="minutebars")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch", help="merge bar files and publish the four results")
    b.add_argument("--input", action="append", required=True, help="bar file or folder (repeatable)")
    b.add_argument("--output", required=True, help="folder receiving <result>.csv")
    b.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    b.add_argument("--symbol", action="append", help="keep only these symbols (repeatable)")
    b.add_argument("--split", action="append", default=[], help="publish this result as many part files")
    b.add_argument("--fetched-at", help="fetch time of files without that column, or 'file' for each file's own time")
    s = sub.add_parser("stream", help="process landed bar files and maintain results")
    s.add_argument("--landing", required=True)
    s.add_argument("--state", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--view", action="append", default=[])
    s.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "batch":
        from minutebars.plans.batch import run_bar_analytics

        for name, path in run_bar_analytics(spark, args.input, args.output, symbols=args.symbol,
                                            fmt=args.format, split_results=args.split, fetched_at=args.fetched_at).items():
            print(f"{name}\t{path}")
    else:
        from minutebars.streaming.bars import VIEWS, BarStream

        BarStream(spark, args.landing, args.state, args.view or VIEWS).run(args.checkpoint, args.max_files_per_trigger)


if __name__ == "__main__":
    main()
