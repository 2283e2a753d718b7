"""Indicator definitions and the jobs that evaluate them."""
