"""Batch jobs: table refresh, audited publishing and the scheduled model runs, plus the named queries."""
