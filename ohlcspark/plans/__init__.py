"""Jobs: each function takes a session and the folder holding the raw tables and returns a
DataFrame. They are the entry points a scheduler or notebook calls."""
