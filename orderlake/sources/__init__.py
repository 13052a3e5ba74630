"""Data sources and sinks: CSV feeds, versioned tables, lake layers and topics."""
