"""Readers and writers for the CSV export, topics, student store, uploads and result tables."""
