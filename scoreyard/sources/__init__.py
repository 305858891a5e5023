"""Data sources: raw text lines, typed CSV and JSON records, and warehouse tables."""
