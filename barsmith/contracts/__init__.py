"""Data contracts and validation jobs for bar tables and feature snapshots."""
