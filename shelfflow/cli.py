"""Command line for scheduled runs: capture, rebuild, exports, lookup reload, streaming.

    python -m shelfflow.cli capture --landed /data/landed --history /data/history
    python -m shelfflow.cli export-week --landed /data/landed --history /data/history --out /data/exports --run-date 2019-10-22
    python -m shelfflow.cli export-flows --landed /data/landed --history /data/history --out /data/exports/data.csv --by name
    python -m shelfflow.cli reload-locations --feed /data/locations.tsv --lookup /data/locations
    python -m shelfflow.cli stream-capture --landing /data/landing --landed /data/landed --history /data/history
    python -m shelfflow.cli maintain --landed /data/landed --history /data/history
    SHELFFLOW_SALT=... python -m shelfflow.cli publish --history /data/history --out /data/published

On a cluster, submit the module with ``spark-submit``; the session comes from
the cluster's settings.  ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import sys

from pyspark.sql import SparkSession

from shelfflow.plans import exports, jobs, upkeep
from shelfflow.schemas import HISTORY
from shelfflow.session import JOB_CONF
from shelfflow.sources import locations
from shelfflow.sources.landing import land_exports
from shelfflow.sources.tables import Landing
from shelfflow.sources.versioned import read_version
from shelfflow.streaming import landing as streams


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("shelfflow")
    if master:
        builder = builder.master(master)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shelfflow", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", help="Spark master for local runs (default: the cluster's)")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("capture", help="append unseen hold versions of the landed polls to the history")
    source = c.add_mutually_exclusive_group(required=True)
    source.add_argument("--landed", help="folder with the landed tables")
    source.add_argument("--polls", help="folder where land_poll writes the source tables of each poll")
    c.add_argument("--history", required=True)
    c.add_argument("--poll-id", type=int)

    r = sub.add_parser("rebuild", help="rebuild the history from the landed polls and swap it in")
    r.add_argument("--landed", required=True)
    r.add_argument("--history", required=True)

    w = sub.add_parser("export-week", help="write last week's named flow report as <label>-filled_holds.csv")
    w.add_argument("--landed", required=True)
    w.add_argument("--history", help="report on this captured history instead of the landed polls")
    w.add_argument("--out", required=True)
    w.add_argument("--run-date", default=dt.date.today().isoformat())
    w.add_argument("--tz", default="UTC")

    b = sub.add_parser("export-weeks", help="write one named flow report per ISO week of the history")
    b.add_argument("--landed", required=True)
    b.add_argument("--history", help="report on this captured history instead of the landed polls")
    b.add_argument("--out", required=True)

    f = sub.add_parser("export-flows", help="write the all-time flow report as one CSV file")
    f.add_argument("--landed", required=True)
    f.add_argument("--history", help="report on this captured history instead of the landed polls")
    f.add_argument("--out", required=True)
    f.add_argument("--by", choices=["code", "name"], default="name")

    q = sub.add_parser("quarantine", help="split landed rows into clean and quarantined tables")
    q.add_argument("--landed", required=True)
    q.add_argument("--clean", required=True)
    q.add_argument("--quarantine", required=True)

    land = sub.add_parser("land-exports", help="land the source exports of polls that have not been landed")
    land.add_argument("--exports", required=True, help="folder with the log of exports and the exported tables")
    land.add_argument("--polls", required=True)

    m = sub.add_parser("maintain", help="correct stamps that late polls changed, and gather the history's files")
    m.add_argument("--landed", required=True)
    m.add_argument("--history", required=True)

    a = sub.add_parser("adopt", help="continue the stored legacy history without storing its content twice")
    a.add_argument("--landed", required=True)
    a.add_argument("--history", required=True)

    pb = sub.add_parser("publish", help="write the history with salted hashes for analysts")
    pb.add_argument("--history", required=True)
    pb.add_argument("--out", required=True)
    pb.add_argument("--salt-variable", default="SHELFFLOW_SALT", help="environment variable that holds the salt")

    fg = sub.add_parser("forget-patrons", help="remove personal data of patrons that the source has deleted")
    fg.add_argument("--polls", required=True)
    fg.add_argument("--history", required=True)

    lk = sub.add_parser("reload-locations", help="replace the location lookup from a tab-separated export")
    lk.add_argument("--feed", required=True)
    lk.add_argument("--lookup", required=True)
    lk.add_argument("--rejects")

    s = sub.add_parser("stream-capture", help="keep the history current as polls land")
    s.add_argument("--landing", required=True, help="folder where poll files arrive")
    s.add_argument("--landed", required=True, help="folder with the record, item and group tables")
    s.add_argument("--history", required=True)
    s.add_argument("--checkpoint")
    s.add_argument("--once", action="store_true", help="process what is available and stop")
    s.add_argument("--interval", default="5 minutes")
    return p


def export(args: argparse.Namespace, spark: SparkSession) -> dict:
    history = read_version(spark, args.history, HISTORY) if args.history else None
    if args.command == "export-week":
        return {"file": exports.export_last_week(spark, args.landed, args.out, args.run_date, args.tz, history)}
    if args.command == "export-weeks":
        return {"files": exports.export_weekly_backfill(spark, args.landed, args.out, history)}
    write = exports.export_flow_by_name if args.by == "name" else exports.export_flow_by_code
    return {"file": write(spark, args.landed, args.out, history)}


def upkeep_job(args: argparse.Namespace, spark: SparkSession) -> dict:
    if args.command == "publish":
        upkeep.publish_table(read_version(spark, args.history, HISTORY), os.environ[args.salt_variable], args.out)
        return {"published": args.out}
    if args.command == "forget-patrons":
        patrons = upkeep.deleted_patrons(spark, args.polls)
        return {"to_delete": upkeep.forget_patrons(spark, args.history, patrons)}
    t = Landing(spark, args.landed)
    tables = (t.hold_snapshots, t.record_metadata, t.item_states, t.statistic_groups)
    if args.command == "adopt":
        return {"appended": upkeep.adopt_history(spark, t.hold_history, *tables, args.history)}
    return {"corrected": upkeep.maintain_history(spark, args.history, *tables, adopted=t.hold_history).count()}


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    if args.command in ("maintain", "adopt", "publish", "forget-patrons"):
        return upkeep_job(args, spark)
    if args.command == "land-exports":
        return {"landed": land_exports(spark, args.exports, args.polls)}
    if args.command.startswith("export"):
        return export(args, spark)
    if args.command == "capture" and args.polls:
        return {"appended": jobs.capture_polls(spark, args.polls, args.history, args.poll_id)}
    if args.command == "capture":
        return {"appended": jobs.capture_landing(spark, args.landed, args.history, args.poll_id)}
    if args.command == "rebuild":
        return {"previous_kept_at": jobs.rebuild_history(spark, args.landed, args.history)}
    if args.command == "quarantine":
        clean, held = jobs.quarantine_snapshots(spark, args.landed, args.clean, args.quarantine)
        return {"clean": clean, "quarantined": held}
    if args.command == "reload-locations":
        feed = locations.read_feed_file(spark, args.feed)
        rejects = args.rejects or f"{args.lookup.rstrip('/')}.rejected"
        return {"codes": locations.reload_lookup(feed, args.lookup, rejects)}
    if args.command == "stream-capture":
        t = Landing(spark, args.landed)
        checkpoint = args.checkpoint or f"{args.history.rstrip('/')}.stream-checkpoint"
        query = streams.start_capture_stream(
            spark, args.landing, args.history, t.record_metadata, t.item_states, t.statistic_groups,
            checkpoint, once=args.once, interval=args.interval, seed=t.hold_history,
        )
        query.awaitTermination()
        return {"history": args.history}
    raise ValueError(args.command)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    result = run(args, spark or _session(args.master))
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
    sys.exit(0)
