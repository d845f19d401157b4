"""``python -m weekbeat.llm``: the corpus queries as commands."""

from weekbeat.cli import main
from weekbeat.llm import queries

COMMANDS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.license_findings,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.document_fingerprints,
    queries.document_token_counts,
    queries.bpe_round_trips,
    queries.packed_pieces,
    queries.training_sequences,
)

if __name__ == "__main__":
    main(jobs={command.__name__: command for command in COMMANDS})
