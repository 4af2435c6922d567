"""CLI entry point for the corpus queries: ``python -m zoneload.llm <query> <data folder> [--save PATH]``."""

import sys

from zoneload import cli
from zoneload.llm import queries

QUERIES = (
    queries.toxicity_scores,
    queries.formatted_conversations,
    queries.license_findings,
    queries.language_predictions,
    queries.equal_text_groups,
    queries.words_in_mix,
    queries.texts_without_repeated_lines,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.repeated_passage_counts,
)

if __name__ == "__main__":
    sys.exit(
        cli.main(
            commands={query.__name__: query for query in QUERIES},
            description="Prepare a text corpus.",
        )
    )
