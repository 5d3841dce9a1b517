"""End-to-end batch jobs that read and transform input, then write a table or the result store."""
