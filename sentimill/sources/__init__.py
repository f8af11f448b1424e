"""Sources and sinks: table readers, the envelope feed, metrics logs and the model store."""
