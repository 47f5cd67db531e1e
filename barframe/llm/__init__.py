"""Text operators for preparing training corpora: cleaning, scoring, deduplication, tokens."""
