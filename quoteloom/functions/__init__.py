"""Row-level column helpers. All of them run in the JVM and are independent of the session time zone."""
