"""Command-line interface for the training-data jobs: ``python -m quadrille.llm JOB DATA_DIR [options]``."""

from quadrille.cli import main
from quadrille.llm import jobs

JOB_GROUPS = {
    "reading and judging": [
        jobs.page_texts,
        jobs.document_languages,
        jobs.quality_scores,
        jobs.nearest_embeddings,
    ],
    "cleaning": [
        jobs.near_duplicate_groups,
        jobs.deduplicated_passages,
        jobs.benchmark_contamination,
    ],
    "delivering": [
        jobs.document_token_counts,
        jobs.packed_pieces,
        jobs.document_shards,
    ],
}

if __name__ == "__main__":
    main(subjects=JOB_GROUPS)
