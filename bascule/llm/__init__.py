"""Operators that turn raw documents into a language-model training corpus."""
