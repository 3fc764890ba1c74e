"""Predefined jobs for student cells and their column families, call log and weekly sheets."""
