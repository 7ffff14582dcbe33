"""File readers and writers, and the registry API client."""
