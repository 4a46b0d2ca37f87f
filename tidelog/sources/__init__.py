"""Record sources and sinks: exported logs, Kafka topics, capture files, text files."""
