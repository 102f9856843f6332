"""Run one training-data job: `python -m quaymart.llm JOB CORPUS_DIR OUTPUT_DIR`."""

import argparse

from quaymart.llm import jobs
from quaymart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_languages,
        jobs.near_duplicate_components,
        jobs.formatted_conversations,
        jobs.toxicity_scores,
        jobs.benchmark_contamination,
        jobs.packed_pieces,
        jobs.rule_verdicts,
        jobs.stored_tokens,
        jobs.quality_scores,
        jobs.pseudonymised_texts,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="quaymart.llm", description="Apply one operator to a whole corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("corpus_dir")
    parser.add_argument(
        "output_dir",
        help="gets the Parquet table `result`, and from stored_tokens the `tokens`",
    )
    arguments = parser.parse_args()
    job = JOBS[arguments.job]
    options = (
        {"output_dir": f"{arguments.output_dir}/tokens"}
        if job is jobs.stored_tokens
        else {}
    )
    job(build_session(), arguments.corpus_dir, **options).write.parquet(
        f"{arguments.output_dir}/result"
    )
