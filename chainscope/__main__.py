"""Command line: run one analysis, or the report jobs, over a folder of ledger tables.

    python -m chainscope list
    python -m chainscope run top_contracts_by_value --data hdfs:///ledger --output hdfs:///out/top
    python -m chainscope run monthly_tx_count --data /data/ledger --show 50
    python -m chainscope run watchlist_contract_gas --data /data/ledger --watchlist 0xaa,0xbb --show 50
    python -m chainscope reports --data hdfs:///ledger --root hdfs:///reports [--resume --run-time 2019-02-01T12:30:05]
    python -m chainscope reports --text hdfs:///exports --root hdfs:///reports
    python -m chainscope convert --text hdfs:///exports --output hdfs:///ledger
    python -m chainscope ingest transactions --text hdfs:///exports/transactions.csv --output hdfs:///typed/txs

`run` writes the result as Parquet to `--output` (or prints it with `--show`). `reports` runs
the six report jobs into `<root>/<dd-mm-YYYY_HH-MM-SS>/`; with `--resume` and the same
`--run-time` it completes an interrupted run folder. `ingest` reads an export's text by column
position and writes the typed rows and the quarantined lines under `--output`.

A folder of text exports holds `transactions.csv`, `blocks.csv`, `contracts.csv` and `scams.csv`,
each a file or a folder. `reports` reads it with `--text`; `convert` writes the tables that all
analyses take with `--data`. Analyses with a `k`, a `horizon` or a `watchlist` accept these as
options.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from chainscope import jobs

INGESTERS = {"transactions": "ingest_transactions", "blocks": "ingest_blocks", "contracts": "ingest_contracts",
             "scams": "ingest_scam_listings"}


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def _addresses(text: str) -> list[str]:
    return [a.strip() for a in text.split(",") if a.strip()]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chainscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding the four ledger tables")
    out = run.add_mutually_exclusive_group(required=True)
    out.add_argument("--output", help="write the result as Parquet here")
    out.add_argument("--show", type=int, help="print this many rows")
    run.add_argument("--horizon", type=int, help="months to forecast")
    rep = sub.add_parser("reports", help="run the six report jobs into one run folder")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding the four ledger tables")
    source.add_argument("--text", help="folder holding the four text exports")
    for command in (run, rep):
        command.add_argument("--k", type=int, help="rows of a ranking (default: 10)")
        command.add_argument("--watchlist", type=_addresses, help="addresses to watch, separated by commas")
    rep.add_argument("--root", required=True)
    rep.add_argument("--run-time", help="ISO time naming the run folder (default: now)")
    rep.add_argument("--resume", action="store_true", help="complete an interrupted run folder")
    con = sub.add_parser("convert", help="write the four text exports as the tables that the analyses read")
    con.add_argument("--text", required=True, help="folder holding the four text exports")
    con.add_argument("--output", required=True)
    ing = sub.add_parser("ingest", help="type an export's text, quarantining lines that do not parse")
    ing.add_argument("table", choices=sorted(INGESTERS))
    ing.add_argument("--text", required=True, help="export file or folder")
    ing.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.command == "list":
        for name in sorted(known):
            summary = " ".join((inspect.getdoc(known[name]) or "").split("\n\n")[0].split())
            print(f"{name:36} {summary}")
        return 0

    from chainscope.session import build_session
    spark = build_session()
    if args.command == "run":
        if args.name not in known:
            parser.error(f"unknown analysis {args.name!r}; see `python -m chainscope list`")
        options = {name: getattr(args, name) for name in ("k", "horizon", "watchlist") if getattr(args, name) is not None}
        if unknown := options.keys() - inspect.signature(known[args.name]).parameters.keys():
            parser.error(f"{args.name} takes no {', '.join(sorted(unknown))}")
        result = known[args.name](spark, args.data, **options)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0

    if args.command == "ingest":
        from chainscope.sources import export_text
        typed, quarantine = getattr(export_text, INGESTERS[args.table])(
            export_text.read_export_lines(spark, args.text), args.output)
        print(f"typed rows: {typed.count()}, quarantined lines: {quarantine.count()}")
        return 0

    from chainscope.sources import export_text, tables
    if args.command == "convert":
        for name in export_text.EXPORT_FILES:
            export_text.read_export_table(spark, args.text, name).write.parquet(tables.table_path(args.output, name))
        return 0

    from chainscope.plans import reports
    read, folder = (export_text.read_export_table, args.text) if args.text else (tables.read_table, args.data)
    run_time = datetime.datetime.fromisoformat(args.run_time) if args.run_time else datetime.datetime.now()
    listing = reports.run_all_reports(
        spark, *[read(spark, folder, name) for name in ("ledger_txs", "ledger_blocks", "ledger_contracts", "scam_listings")],
        args.root, run_time, resume=args.resume, k=args.k or 10, watchlist=args.watchlist)
    listing.show(len(reports.RESULT_NAMES), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
