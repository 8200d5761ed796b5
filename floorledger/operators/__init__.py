"""Reusable DataFrame transformations. They publish no output; the jobs decide what is persisted."""
