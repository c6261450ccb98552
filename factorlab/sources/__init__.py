"""Readers and writers: named input tables, raw text lines, and the model store."""
