"""Readers and writers: store tables, raw delivery, JDBC transfer, ad hoc SQL."""
