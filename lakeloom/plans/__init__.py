"""End-to-end jobs.  Each takes the session and paths as arguments."""
