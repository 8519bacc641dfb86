"""Readers for topics, files, workbooks, document dumps and SQL tables."""
