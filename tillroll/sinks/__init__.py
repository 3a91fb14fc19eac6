"""Writers: event archives, dead letters, fact tables and the order state table."""
