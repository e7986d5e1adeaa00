"""Readers and writers: trace tables and text, profile CSV, totals TSV."""
