"""Sources and sinks: table readers, text and key/value files, SequenceFiles, search transports."""
