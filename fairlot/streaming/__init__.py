"""Incremental versions of the batch jobs. Each processes the available input files, then stops."""
