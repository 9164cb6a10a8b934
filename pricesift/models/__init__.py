"""Candidate scoring models and the versioned model store."""
