"""Operators for preparing large text corpora: counting, filtering, de-duplicating, mixing and encoding."""
