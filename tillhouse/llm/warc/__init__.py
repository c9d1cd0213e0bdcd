"""Web archives (WARC 1.1) as a Spark data source."""
