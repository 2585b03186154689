"""Readers and writers: project tables, raw dumps, catalog CSV, vector text and the feature spec."""
