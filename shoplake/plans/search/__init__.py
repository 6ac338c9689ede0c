"""Full-text log search, implemented as joins between a query table and an inverted index."""
