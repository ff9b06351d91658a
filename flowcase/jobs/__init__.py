"""Standalone batch jobs, runnable with ``python -m flowcase.jobs <job> ...``."""
