"""Whole jobs: the first-upgrade report and policy-driven ingestion."""
