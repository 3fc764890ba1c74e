"""Predefined jobs over ``ratings``, ``viewers``, ``movies`` and ``rating_feed``."""
