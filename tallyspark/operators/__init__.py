"""DataFrame-in, DataFrame-out analytical operators, grouped by domain."""
