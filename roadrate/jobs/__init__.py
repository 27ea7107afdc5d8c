"""Batch jobs. Each reads a data directory, publishes its outputs as a run and returns its main table.

A job's `output` is the directory that stores its runs (see `roadrate.sources.runs`). If omitted,
the run is written to a new directory in the session's scratch space.
"""
