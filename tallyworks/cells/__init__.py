"""Bulk reads and writes for sparse wide-column tables of versioned cells."""
