"""Tokenization, detokenization and on-disk storage of token ids."""
