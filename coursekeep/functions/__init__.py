"""Row-level rules implemented as native column expressions. All of them run in the JVM."""
