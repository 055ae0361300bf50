"""Finding and redacting personal data by weak supervision. All work on texts is done by built-in functions."""
