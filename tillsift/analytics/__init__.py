"""Analyses of declines, retries, customers, revenue and fraud. Each takes the feeds as DataFrames."""
