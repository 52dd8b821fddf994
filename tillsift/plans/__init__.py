"""The report of declined but legitimate orders, and the batch jobs that write and maintain stored tables."""
