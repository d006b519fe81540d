"""Loads and jobs: the layered warehouse, the batch refresh, the dashboard
refresh and runnable jobs over a folder of input tables."""
