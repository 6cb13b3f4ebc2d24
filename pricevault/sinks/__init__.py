"""Writers: overwrite, append-only-new, partition replace and versioned replace."""
