"""Readers for the marketplace tables, and storage for intermediate and final results."""
