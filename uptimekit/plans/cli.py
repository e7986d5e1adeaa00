"""Command-line entry for the batch jobs, the streaming jobs and the quarantine tables.

Examples (with spark-submit, or plain ``python -m`` for a local session)::

    python -m uptimekit.plans.cli activity-profile --input traces/ --input-format text --output out/profile
    python -m uptimekit.plans.cli total-uptime --input lines.parquet --output out/totals --num-files 10
    python -m uptimekit.plans.cli qualifying --input traces/ --input-format text --output out/result
    python -m uptimekit.plans.cli fleet-statistics --input profiles/ --input-format text --output out/stats
    python -m uptimekit.plans.cli fleet-figures --input profiles/ --output out/figures
    python -m uptimekit.plans.cli clean-trace --input traces/ --output out/clean
    python -m uptimekit.plans.cli merge-profiles --input profiles/ --output out/merged
    python -m uptimekit.plans.cli machine-timeline --input trace_events.parquet --output out/timeline
    python -m uptimekit.plans.cli trailing-activity --input new_events.parquet --output out/activity --batch 2019-05
    python -m uptimekit.plans.cli stream-silences --input events/ --output out/alerts --checkpoint ckpt/alerts --trigger "1 minute"
    python -m uptimekit.plans.cli stream-uptime --input events/ --output out/state --checkpoint ckpt/state --trigger "1 minute"
    python -m uptimekit.plans.cli stream-trace --input lines/ --output out/parsed --checkpoint ckpt/parsed

    python -m uptimekit.plans.cli compact-state --output out/state
    python -m uptimekit.plans.cli quarantine-traces --input traces/ --output out/trace_quarantine

The streaming commands keep running with ``--trigger``; without it they
process every file present and stop. Restarting with the same checkpoint
resumes where the last run stopped. ``compact-state`` snapshots the machine
state table so reads skip the batches the snapshot covers.

On a cluster pass ``--conf spark.checkpoint.dir=<shared folder>`` (or set it
in the cluster's defaults); the statistics job checkpoints there.
"""

from __future__ import annotations

import argparse
import sys

from uptimekit.plans import jobs
from uptimekit.session import build_session
from uptimekit.sources import profile_csv, trace_text
from uptimekit.streaming import silence_stream, trace_stream, uptime_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="uptimekit", description=__doc__.splitlines()[0])
    parser.add_argument(
        "job",
        choices=[
            "activity-profile", "total-uptime", "qualifying", "fleet-statistics",
            "fleet-figures", "clean-trace", "merge-profiles", "machine-timeline",
            "trailing-activity", "qualifying-restatement", "stream-uptime", "stream-trace", "stream-silences", "compact-state", "quarantine-traces",
            "quarantine-profiles",
        ],
    )
    parser.add_argument("--input", default=None, help="input lines table or text files")
    parser.add_argument("--output", required=True, help="output folder (replaced)")
    parser.add_argument(
        "--input-format", choices=[jobs.LINES_TABLE, jobs.TEXT_FILES], default=jobs.TEXT_FILES
    )
    parser.add_argument("--num-files", type=int, default=None, help="number of output files")
    parser.add_argument("--min-days", type=float, default=300.0, help="least observed span")
    parser.add_argument("--min-hours", type=float, default=1.0, help="least average hours a day")
    parser.add_argument("--batch", default="all", help="name of a delivery of events")
    parser.add_argument("--checkpoint", default=None, help="streaming checkpoint folder")
    parser.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '1 minute'")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"uptimekit-{args.job}", master=args.master, conf=conf)
    if args.job == "compact-state":
        upto = uptime_stream.compact_machine_state(spark, args.output)
        print(f"compact-state: snapshot of {args.output} covers batches up to {upto}")
        return 0
    if args.input is None:
        parser.error("--input is required")
    if args.job.startswith("stream-"):
        return _stream(spark, args)
    if args.job.startswith("quarantine-"):
        lines = jobs.load_lines(spark, args.input, args.input_format, for_quarantine=True)
        if args.job == "quarantine-traces":
            rejected = trace_text.quarantine_trace_lines(lines)
        else:
            rejected = profile_csv.quarantine_profile_lines(lines)
        n = trace_text.write_quarantine(rejected, args.output).count()
        print(f"{args.job}: {n} rejected lines written to {args.output}")
        return 0
    if args.job == "activity-profile":
        out = jobs.activity_profile_job(
            spark, args.input, args.output, args.input_format, args.num_files
        )
    elif args.job == "total-uptime":
        out = jobs.total_uptime_job(spark, args.input, args.output, args.input_format, args.num_files)
    elif args.job == "qualifying":
        out = jobs.qualifying_machines_job(
            spark, args.input, args.output, args.input_format, args.min_days, args.min_hours,
            args.num_files,
        )
    elif args.job == "merge-profiles":
        out = jobs.merge_profiles_job(spark, args.input, args.output, args.input_format, args.num_files)
    elif args.job == "clean-trace":
        out = jobs.clean_trace_job(spark, args.input, args.output, args.input_format)
    elif args.job == "machine-timeline":
        out = jobs.machine_timeline_job(spark, args.input, args.output)
    elif args.job == "trailing-activity":
        out = jobs.trailing_activity_job(spark, args.input, args.output, args.batch)
    elif args.job == "qualifying-restatement":
        out = jobs.qualifying_restatement_job(spark, args.input, args.output, args.min_days, args.min_hours)
    elif args.job == "fleet-figures":
        out = jobs.fleet_figures_job(spark, args.input, args.output, args.input_format)
    else:
        out = jobs.fleet_statistics_job(spark, args.input, args.output, args.input_format)
    print(f"{args.job}: {out.count()} rows written to {args.output}")
    return 0


def _stream(spark, args) -> int:
    if not args.checkpoint:
        raise SystemExit("--checkpoint is required for streaming commands")
    available_now = args.trigger is None
    if args.job == "stream-uptime":
        events = uptime_stream.event_stream(
            spark, args.input, max_files_per_trigger=args.max_files_per_trigger
        )
        query = uptime_stream.start_machine_state(
            events, args.output, args.checkpoint, available_now, args.trigger
        )
        query.awaitTermination()
        n = uptime_stream.maintained_profile(spark, args.output).count()
        print(f"stream-uptime: {n} machine profiles maintained in {args.output}")
    elif args.job == "stream-silences":
        events = uptime_stream.event_stream(spark, args.input, max_files_per_trigger=args.max_files_per_trigger)
        silence_stream.start_silence_alerts(
            events, args.output, args.checkpoint, processing_time=args.trigger
        ).awaitTermination()
        n = silence_stream.silences(spark, args.output).where("heard_again is null").count()
        print(f"stream-silences: {n} machines are silent, see {args.output}")
    else:
        lines = trace_stream.line_stream(
            spark, args.input, max_files_per_trigger=args.max_files_per_trigger
        )
        query = trace_stream.start_trace_parsing(
            lines, args.output, args.checkpoint, available_now, args.trigger
        )
        query.awaitTermination()
        n = trace_stream.parsed_events(spark, args.output).count()
        print(f"stream-trace: {n} parsed events in {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
