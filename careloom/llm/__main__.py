"""Command-line interface for the corpus jobs: `python -m careloom.llm JOB SOURCE [options]`."""

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from careloom.cli import main
from careloom.llm import jobs


@wraps(jobs.pseudonymize_documents)
def _pseudonymize_with_a_secret(spark: SparkSession, source: str) -> DataFrame:
    jobs.require_pseudonym_key(spark)
    return jobs.pseudonymize_documents(spark, source)


JOBS = (
    jobs.judge_documents,
    jobs.classify_near_duplicates,
    jobs.remove_repeated_passages,
    jobs.find_benchmark_leaks,
    _pseudonymize_with_a_secret,
    jobs.tokenize_documents,
    jobs.token_length_histogram,
    jobs.context_limit_totals,
    jobs.token_length_quantiles,
    jobs.format_threads,
    jobs.judge_pages,
    jobs.archive_pages,
    jobs.shard_documents,
    jobs.audit_conversations,
    jobs.cluster_embeddings,
)

if __name__ == "__main__":
    main(
        jobs={job.__name__: job for job in JOBS},
        about="Prepare text corpora for training language models.",
    )
