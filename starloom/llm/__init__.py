"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Install its optional dependencies with
`pip install starloom[llm]`.
"""
