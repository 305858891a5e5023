"""Jobs for each data domain. They take DataFrames, models and paths; no location is hardcoded."""
