"""Readers and writers. Every path may be local or a URI."""
