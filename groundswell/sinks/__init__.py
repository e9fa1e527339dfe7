"""Output sinks for the console, ranking folders, stored tables and a caching service."""
