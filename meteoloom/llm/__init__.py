"""Training-corpus operators: scoring, filtering, deduplication, placement,
search and tokenization of documents, vectors and web pages."""
