"""Data quality checks for the input feeds, and audits of the resulting report exclusions and restatements."""
