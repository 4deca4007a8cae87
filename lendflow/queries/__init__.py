"""Named queries: one function per report, taking a Spark session and a landing folder."""
