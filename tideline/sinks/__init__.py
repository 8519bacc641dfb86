"""Writers for files, topics, SQL tables, key-value hashes and indexes."""
