"""Data quality reports that monitor each pipeline stage for data loss, layout changes and inconsistent labels."""
