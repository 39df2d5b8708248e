"""Text corpus operators: filtering, deduplication, tokenising and formatting of documents."""
