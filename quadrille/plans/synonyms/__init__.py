"""Word statistics, co-occurrence stripes, and word and document similarity."""
