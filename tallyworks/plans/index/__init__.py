"""Predefined jobs over ``text_files``, ``file_changes`` and ``saved_searches``."""
