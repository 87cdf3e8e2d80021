"""Command-line interface. Each job and stream is a subcommand, with its parameters exposed as options."""

import argparse
import json
from collections.abc import Sequence

from volgauge.jobs import (
    clean,
    end_to_end,
    evaluate,
    ingest,
    label,
    merge,
    serve,
    train,
    update,
)
from volgauge.options import build_kwargs, build_command_parser
from volgauge.session import session_builder
from volgauge.streaming import streams

JOBS = {
    "ingest-records": ingest.ingest_vendor_records,
    "ingest-quotes": ingest.ingest_quote_table,
    "load-records": ingest.load_vendor_records,
    "load-quotes": ingest.load_quote_table,
    "clean": clean.clean_bar_table,
    "clean-intraday": clean.clean_intraday_table,
    "quarantine": clean.quarantine_rejected_bars,
    "context": merge.build_index_context,
    "merge": merge.merge_clean_tables,
    "merge-raw": merge.merge_raw_tables,
    "label": label.label_merged_table,
    "label-raw": label.label_raw_tables,
    "split": label.build_feature_splits,
    "feature-history": label.build_feature_history,
    "train": train.train_baselines,
    "train-purged": train.train_purged_baselines,
    "forecast": train.forecast_regimes,
    "prepare": end_to_end.prepare_model_table,
    "run-all": end_to_end.run_end_to_end,
    "update-bars": update.update_clean_table,
    "update-features": update.update_feature_table,
    "extract": serve.extract_bars,
    "answer-requests": serve.answer_fetch_requests,
    "publish": serve.publish_by_symbol,
    "document-runs": evaluate.document_runs,
}

STREAMS = {
    "stream-records": streams.vendor_stream,
    "stream-bars": streams.clean_bar_stream,
    "stream-context": streams.context_stream,
    "stream-trades": streams.trade_bar_stream,
    "stream-features": streams.latest_feature_stream,
    "stream-labels": streams.label_stream,
    "stream-alerts": streams.alert_stream,
    "stream-forecasts": streams.forecast_stream,
    "stream-monitor": streams.monitor_stream,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser, subparsers = build_command_parser(
        "volgauge", "Volatility features, regimes and models on Spark.", JOBS | STREAMS
    )
    for name in STREAMS:
        subparsers[name].add_argument(
            "--every",
            help="keep running and look for files this often, such as '1 minute'",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Batch jobs print their report as JSON."""
    args = build_parser().parse_args(argv)
    handler = (JOBS | STREAMS)[args.command]
    result = handler(
        session_builder(f"volgauge {args.command}").getOrCreate(),
        **build_kwargs(handler, args),
    )
    if args.command in STREAMS:
        result.start(args.every).awaitTermination()
    else:
        print(json.dumps(result.report, indent=2, ensure_ascii=False))
