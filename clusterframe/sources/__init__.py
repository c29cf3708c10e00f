"""Readers that turn raw text lines and raw tables into typed DataFrames,
and writers that export results as text. Every reader splits its input into
valid rows and a quarantine of rejected rows with a reason."""
