"""Stock suites, jobs that read and write tables, and the legacy export."""
