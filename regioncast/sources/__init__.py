"""Readers and writers: landed feeds, the message topic, JDBC and the table store."""
