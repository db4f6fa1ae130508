"""End-to-end jobs that read DataFrames or CSV folders and write results to an output folder."""
