"""Runnable jobs over a folder of input tables; each returns its result as a DataFrame."""
