"""Whole jobs: each function takes a session and a source folder and returns a DataFrame."""
