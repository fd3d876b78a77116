"""DataFrame transformations that turn collected responses into feature tables and metrics."""
