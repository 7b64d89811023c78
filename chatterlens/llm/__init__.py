"""Operators that turn raw documents, vectors, pages and dialogues into
language-model training data. Nothing else in the library imports this package."""
