"""Exact pattern mining: market basket analysis and customer identity resolution."""
