"""Readers for the warehouse and raw CSV exports, and writers for stages, scoring runs and models."""
