"""CLI for the text operators. Each job is a subcommand, with its parameters exposed as options."""

import json
from collections.abc import Sequence

from volgauge.llm import jobs
from volgauge.options import build_kwargs, build_command_parser
from volgauge.session import session_builder
from volgauge.sources.scratch import scratch_scope

JOBS = {
    "train-quality": jobs.train_quality,
    "filter-quality": jobs.filter_quality,
    "train-toxicity": jobs.train_toxicity,
    "score-toxicity": jobs.score_toxicity,
    "remove-copies": jobs.remove_copies,
    "remove-near-copies": jobs.remove_near_copies,
    "mix": jobs.mix_sources,
    "shard": jobs.shard_documents,
    "format-chat": jobs.format_chat,
    "encode": jobs.encode_documents,
    "store-tokens": jobs.store_tokens,
    "index-vectors": jobs.index_vectors,
    "search-vectors": jobs.search_vectors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    parser, _ = build_command_parser(
        "volgauge.llm",
        "Prepare text corpora for language model training on Spark.",
        JOBS,
    )
    args = parser.parse_args(argv)
    job = JOBS[args.command]
    spark = session_builder(f"volgauge.llm {args.command}").getOrCreate()
    with scratch_scope(spark):
        print(
            json.dumps(
                job(spark, **build_kwargs(job, args)), indent=2, ensure_ascii=False
            )
        )
