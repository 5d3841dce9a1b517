"""Trip data sources and result sinks."""
