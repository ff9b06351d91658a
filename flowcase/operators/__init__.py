"""DataFrame-to-DataFrame operators: relational helpers, orders, scores, feeds, windows, sequences."""
