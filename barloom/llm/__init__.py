"""Text preprocessing for language-model training: filtering, deduplication, redaction, formatting and tokenisation."""
