"""Readers and writers: table folders, CSV, JSON items, JDBC, keyed stores."""
