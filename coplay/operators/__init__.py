"""DataFrame operators for preferences, similarity, scoring and evaluation, and their underlying primitives."""
