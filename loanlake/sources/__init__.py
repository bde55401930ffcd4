"""Readers that turn stored tables and raw file content into DataFrames."""
