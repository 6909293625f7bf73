"""Operators that prepare text, vectors, pages and chats as training data."""
