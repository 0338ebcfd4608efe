"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and archiving.

The rest of the library does not depend on this package.
"""
