"""CLI for the corpus jobs: `python -m greentally.llm JOB --data DIR [--save PATH]`."""

import sys

from greentally.cli import main
from greentally.llm import jobs

JOB_GROUPS = {
    "scores": (jobs.language_model_scores, jobs.toxicity_scores, jobs.quality_scores),
    "duplicates": (
        jobs.repeated_passages,
        jobs.near_duplicate_classes,
        jobs.nearest_embeddings,
    ),
    "training data": (
        jobs.pseudonymised_documents,
        jobs.mixed_documents,
        jobs.token_digests,
    ),
}

if __name__ == "__main__":
    sys.exit(main(subjects=JOB_GROUPS))
