"""Shared utilities for corpus operators: words, tokens, ranks, filters, links and file access."""
