"""Operators that turn raw text, vectors and chats into training data.

Nothing outside this subpackage imports it.
"""
