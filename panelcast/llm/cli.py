"""Command-line interface: ``python -m panelcast.llm JOB INPUT_DIR [--output DIR]``."""

from collections.abc import Sequence

from panelcast.cli import CommandLine
from panelcast.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.warc_index,
        jobs.warc_round_trip,
        jobs.language_id,
        jobs.toxicity,
        jobs.secret_scan,
        jobs.quality_rules,
        jobs.exact_dedup,
        jobs.near_dedup,
        jobs.line_dedup,
        jobs.token_counts,
        jobs.source_audit,
        jobs.embedding_whitening,
        jobs.source_mixing,
        jobs.sequence_packing,
    )
}
JOB_OPTIONS = {
    "tokenizer": {"help": "a .tiktoken, .json or .model vocabulary file"},
    "patterns_only": {
        "action": "store_true",
        "help": "scan without a model or any findings",
    },
    "shingle_words": {"type": int, "help": "the words in a shingle"},
    "min_chars": {
        "type": int,
        "help": "the code points from which a line may be dropped",
    },
    "min_documents": {
        "type": int,
        "help": "the documents from which a line or term is common",
    },
    "top_terms": {"type": int, "help": "the terms listed for each source"},
    "components": {"type": int, "help": "the principal components to keep"},
    "percent": {
        "type": int,
        "help": "the least Jaccard similarity of two linked texts",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    CommandLine(
        "panelcast.llm", "Prepare text corpora on Spark.", JOBS, JOB_OPTIONS
    ).run(argv)
