"""Column expressions for timestamps, amounts, text normalization and payment verdicts.

They use only Spark built-ins, and their results do not depend on the session time zone or ANSI mode.
"""
