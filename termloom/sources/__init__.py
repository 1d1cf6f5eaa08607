"""Readers for corpora and exports, and writers for job results."""
