"""Audits of source data and past runs: rejected records, changes, missed updates and performance."""
