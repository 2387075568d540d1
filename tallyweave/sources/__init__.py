"""Readers that turn raw lines, messages and tables into typed DataFrames."""
