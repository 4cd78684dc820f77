"""Running bounded and continuous streams, and their sinks."""
