"""Composed jobs: the scoring run and everything built on its score table."""
