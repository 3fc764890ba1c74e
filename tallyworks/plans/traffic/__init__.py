"""Predefined jobs for the ``flow_log`` dataset."""
