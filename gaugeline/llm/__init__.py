"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Duplicate rows get no special handling, and empty input produces empty output.
- Added columns overwrite input columns with the same name; all other columns are preserved.
- The size of any collected or broadcast data is bounded by a parameter.
"""
