"""DataFrame-to-DataFrame operators: cleaning, reports, feed ingest, the
alert store, and id lookups."""
