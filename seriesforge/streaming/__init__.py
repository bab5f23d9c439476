"""Structured Streaming jobs that keep the layers current as envelopes and answers land.

Sources are folders that receive new Parquet files; each job runs until everything available
has been processed (``availableNow``) and keeps its progress in a checkpoint folder, so starting
it again later processes only what arrived since.
"""
