"""Cleansing jobs that standardise the text, dates, locations and years of experience in postings and labels."""
