"""Output sinks: tables, wide-column cells, topics and previews."""
