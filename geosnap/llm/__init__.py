"""Operators that prepare text for language-model training: deduplication, quality,
decontamination, secret scans, scoring, token counts and packing."""
