"""The jobs: each query reads the tables below a folder and returns its result DataFrame.

Each query function takes ``(spark, base)`` where ``base`` is a folder holding
``<table>.parquet`` files, builds its plan from the operators, and returns the
DataFrame; the helpers beside them take and return DataFrames, so the stream
jobs reuse them.
"""
