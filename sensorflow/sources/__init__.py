"""Sources: tables of topic records and text lines, file streams, and topic readers."""
