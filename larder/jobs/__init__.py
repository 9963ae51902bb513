"""Jobs that write data: landing raw batches, loading silver and publishing gold.

Every job can be rerun after an interruption and reaches the same state as an uninterrupted run.
"""
