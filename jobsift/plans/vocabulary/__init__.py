"""Controlled vocabulary jobs: label validation, name standardisation and dictionary tagging."""
