"""A property graph backed by vertex and edge DataFrames, and the algorithms that run on it."""
