"""Structured Streaming forms of the audit and clickstream jobs.

The batch plans' operators run on each micro-batch, and ``batch_tables`` merges
their results, so rows count whenever they land; per-record keyed
state (running totals, changelogs, alerts, action durations) runs through
``applyInPandasWithState``.  Every started query takes a checkpoint folder, so
a stopped job resumes where it left off.
"""
