"""Loads, pipelines, audits and the named queries built from them."""
