"""Operators that prepare text for language-model training: quality rules,
license scans, near-duplicate search, line removal, benchmark
decontamination, toxicity and quality scores, source mixing, chat formatting
and sharding."""
