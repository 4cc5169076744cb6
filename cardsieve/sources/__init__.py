"""Data sources and sinks: text directories, tables, streaming feeds and stores."""
