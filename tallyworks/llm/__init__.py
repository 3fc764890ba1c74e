"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this subpackage. See its ``README.md`` for a usage guide.

All operators follow the same conventions. Empty input produces empty output. Null text is treated
as an empty string, and texts are always processed in full. Operators that add columns preserve the
existing ones, overwriting any with the same name. Each operator documents how it handles null ids
and duplicate rows.
"""
