"""Incremental versions of two counts, kept up to date as records arrive."""
