"""Persisted results that are updated incrementally or resumed after an interruption, without a full recompute."""
