"""Readers and writers: files, message topics and relational databases."""
