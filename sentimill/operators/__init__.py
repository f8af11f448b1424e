"""Operators: input preparation, feature recipes and the incremental learners."""
