"""DataFrame operators: the report's order and payment transforms, and skew-tolerant joins, scans and ranking."""
