"""Writers: the date-partitioned chat table, versioned outputs, files and transcripts."""
