"""Operators that turn crawled documents, pages and chats into training data for language models.

The rest of the library does not depend on this package.
"""
