"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators take documents as a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, they all follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD. Text is never
  truncated; a task holds one batch in memory at a time, containing at least one full document.
- A word is a run of characters other than ASCII whitespace.
- Other columns pass through unchanged, unless an output column of the same name replaces them.
- Ids may be null or duplicated. Where order matters, null ids sort first, and ties between
  different texts with the same id are broken by a hash of the text.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""
