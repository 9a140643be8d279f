"""Read-only reports on a topic, its consumers and the profile table."""
