"""Readers for the stored tables, CSV uploads, landed webhook bodies and the lake."""
