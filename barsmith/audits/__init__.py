"""Audits beyond contract validation: reproducibility, look-ahead bias, lineage and coverage."""
