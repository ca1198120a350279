"""DataFrame -> DataFrame operators over change messages, change logs and state."""
