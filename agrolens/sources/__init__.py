"""Readers for the raw sources and writers for the published layers."""
