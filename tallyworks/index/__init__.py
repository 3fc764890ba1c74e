"""Build and search inverted indexes over text files.

A document ID is the file name before the first dot, so one document may span several files.
Files with a path segment that starts with ``_`` or ``.`` are skipped. A *posting* is a word, a
document and ``tf``, the word's term frequency in that document. Words are matched exactly.
"""
