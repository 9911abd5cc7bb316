"""Ingestion of saved pages into the staging table: file organisation, parsing, landing and loading."""
