"""Models trained on vector DataFrames. The driver collects only aggregates whose size is fixed by the calendar."""
