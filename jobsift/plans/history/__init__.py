"""Posting history derived from daily snapshots: current rows, versions, lifetimes, churn and reposts."""
