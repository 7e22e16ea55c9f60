"""Command-line entry point for the corpus jobs: python -m marketlens.llm JOB --data-dir FOLDER."""

from marketlens.cli import main
from marketlens.llm import jobs

JOBS = (
    jobs.quality_report,
    jobs.line_dedup_report,
    jobs.near_duplicate_classes,
    jobs.benchmark_contamination,
    jobs.packed_pieces,
    jobs.url_verdicts,
    jobs.language_model_scores,
    jobs.document_languages,
    jobs.pseudonymised_documents,
    jobs.license_report,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
