"""Data models: staging views, the star schema and the marts built on top of it."""
