"""Operators that prepare text corpora for LLM training. The rest of the library does not depend on this package."""
