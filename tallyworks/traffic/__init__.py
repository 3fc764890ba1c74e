"""Mobile traffic logs: totals per phone, typed and incremental tables, reports and models."""
