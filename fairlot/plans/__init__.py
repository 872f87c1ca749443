"""Batch jobs. Each reads input paths, writes output paths, logs a report and can be rerun after an interruption."""
