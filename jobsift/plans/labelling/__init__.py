"""Labelling: send new postings to a model, then validate, repair and store its answers."""
