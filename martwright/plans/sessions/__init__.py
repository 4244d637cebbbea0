"""Web sessions: the session summary, its history and user activity."""
