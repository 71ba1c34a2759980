"""Command-line interface: ``python -m ledgerlake.llm <job> <table directory> [options]``."""

from collections.abc import Sequence

from ledgerlake.cli import build_parser, run_command
from ledgerlake.llm import jobs

JOBS = (
    jobs.warc_round_trip,
    jobs.html_main_text,
    jobs.language_id,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.exact_dedup,
    jobs.simhash_near_dedup,
    jobs.benchmark_decontamination,
    jobs.token_counts,
    jobs.phrase_collocations,
    jobs.fill_in_middle,
    jobs.best_fit_packing,
    jobs.curve_packing,
)

ARGUMENTS = {
    "data_dir": (str, "folder of the input tables"),
    "tokenizers": (str, "folder of the vocabulary files; by default TOKENIZER_DIR"),
    "archives": (str, "new folder for the web archives"),
    "capacity": (int, "tokens in a sequence"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    run_command(build_parser({job.__name__: job for job in JOBS}, ARGUMENTS), argv)


if __name__ == "__main__":
    main()
