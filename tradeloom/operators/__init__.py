"""DataFrame-to-DataFrame operators that work on both stored tables and streaming micro-batches."""
