"""Tests for the corpus operators. All documents, toxic examples and chat turns are synthetic."""
