"""Scalar and vector functions for column expressions, SQL, and Arrow batches on executors."""
