"""Dashboard tables: the snapshot, KPIs, charts, posting list and posting details."""
