"""Incremental and streaming versions of the jobs, restartable from their checkpoints."""
