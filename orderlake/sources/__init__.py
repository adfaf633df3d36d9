"""Sources and sinks: the lake tables, raw and curated zones, the order topic."""
