"""Corpus preprocessing for LLM training: filtering, deduplication, pseudonymization, tokenization and search.

Unless documented otherwise, operators take a DataFrame with `doc_id` (integer) and `text` and follow these rules:

- Words are delimited by the six ASCII whitespace characters. Null text has no words.
- Texts are never truncated. Invalid UTF-8 bytes are read as U+FFFD.
- Extra columns are passed through or ignored regardless of name, but an output column overwrites one of the same name.
- Empty input produces empty output.

Nothing else in the library depends on this subpackage.
"""
