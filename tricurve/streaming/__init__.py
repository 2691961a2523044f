"""Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark: late data is always processed, and duplicates are detected no matter how late they
arrive. State therefore grows with the input and is stored off-heap in RocksDB.
"""
