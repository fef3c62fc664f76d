"""Readers: archive tables, derivatives, curated lists, sentences, vectors."""
