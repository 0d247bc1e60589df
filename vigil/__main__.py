"""Command line: run detection as a Spark application.

    spark-submit -m vigil detect --input activity.parquet --output out/
    python -m vigil upload --input raw_log.csv --output out/ --infer-counts

``detect`` scores a canonical activity table (Parquet, or CSV with a
header); ``upload`` rolls a loosely named raw log up to user-days first.
Both write the scored records, the top users and the run metrics under
``--output``.
"""

from __future__ import annotations

import argparse
import sys

from vigil.plans.detect import DetectionSettings, detect, write_detection
from vigil.plans.upload import detect_uploaded_log
from vigil.session import build_session
from vigil.sources.csv import scan_csv


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="vigil", description="Insider-risk detection on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in (("detect", "score a canonical activity table"),
                       ("upload", "roll a raw log up to user-days and score them")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True, help="input path")
        p.add_argument("--output", required=True, help="folder for scored records, top users and metrics")
        p.add_argument("--format", default=None, help="parquet or csv (default: from the file name)")
        p.add_argument("--contamination", type=float, default=0.08, help="expected anomaly share, in (0, 0.5]")
        p.add_argument("--trees", type=int, default=250)
        p.add_argument("--seed", type=int, default=42)
        p.add_argument("--top-n", type=int, default=10)
        p.add_argument("--approximate", action="store_true", help="one-pass approximate quantiles")
        p.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
        if name == "upload":
            p.add_argument("--infer-counts", action="store_true",
                           help="count one email per event and attachments as files when those columns are absent")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master)
    settings = DetectionSettings(contamination=args.contamination, n_trees=args.trees, seed=args.seed,
                                 top_n=args.top_n, approximate_quantiles=args.approximate)
    fmt = args.format or ("csv" if args.input.lower().endswith(".csv") else "parquet")
    if args.command == "detect":
        activity = scan_csv(spark, args.input) if fmt == "csv" else spark.read.format(fmt).load(args.input)
        keys = ("record_id",) if "record_id" in activity.columns else ()
        result = detect(activity, settings, keys=keys)
    else:
        result = detect_uploaded_log(spark, args.input, fmt, args.infer_counts, settings,
                                     rollup_path=f"{args.output.rstrip('/')}/user_day")
    paths = write_detection(result, args.output.rstrip("/"))
    print(f"threshold {result.threshold:.6f}; wrote " + ", ".join(f"{k}: {v}" for k, v in paths.items()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
