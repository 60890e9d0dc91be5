"""Incremental jobs over export batches as they land, with checkpoints that survive restarts."""
