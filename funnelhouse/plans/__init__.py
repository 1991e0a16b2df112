"""Warehouse load jobs and their steps."""
